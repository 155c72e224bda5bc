"""Corrections to a processed layer that is already loaded: taking back a delivery, adding a forgotten column."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.ingest import fresh_layer, load_all, load_feed, shape_delivery
from paddock.operators.changes import upsert_table
from paddock.operators.current import latest_per_key
from paddock.operators.tables import Layer, staged
from paddock.sources.feeds import FACT, LOAD_ORDER, feed
from paddock.sources.landing import delivery_dates, read_delivery, read_feed


def withdraw(spark: SparkSession, source_dir: str, layer: Layer, file_dates: list[str], data_source: str = "archive") -> None:
    """Leave the processed tables as if the deliveries had never arrived.

    ``file_dates`` names all withdrawn deliveries, also those taken back before, since the landing folder still holds
    them.  A dimension goes back to the latest other snapshot, and is dropped if there is none.
    """
    for name in LOAD_ORDER:
        if layer.exists(name):
            take_back = _take_back_rows if feed(name).kind == FACT else _take_back_snapshot
            take_back(spark, source_dir, layer, name, file_dates, data_source)


def _take_back_rows(spark: SparkSession, source_dir: str, layer: Layer, name: str, file_dates: list[str], data_source: str) -> None:
    """Rows that came with the deliveries give way to the row of the same key delivered last before, if there is one.
    Only the partitions that hold such rows are read again and rewritten."""
    spec = feed(name)
    gone = layer.read(name).where(F.col("file_date").isin(file_dates))
    if gone.isEmpty():
        return
    keys = [F.col(stored).alias(delivered) for stored, delivered in zip(spec.processed_keys, spec.keys)]
    others = read_feed(spark, source_dir, name).where(~F.col("file_date").isin(file_dates)).alias("o")
    same = reduce(and_, [F.col(f"o.{k}") == F.col(f"g.{k}") for k in spec.keys])
    before = others.join(gone.select(*keys, "file_date").alias("g"), same & (F.col("o.file_date") < F.col("g.file_date")), "left_semi")
    with staged(shape_delivery(latest_per_key(before, spec.keys), name, data_source), name) as rows:
        layer.change_partitions(
            name, spec.partition_by, gone,
            lambda old: old.where(~F.col("file_date").isin(file_dates)).unionByName(rows.select(*old.columns)), may_empty=True)


def _take_back_snapshot(spark: SparkSession, source_dir: str, layer: Layer, name: str, file_dates: list[str], data_source: str) -> None:
    held = layer.read(name).select(F.max("file_date")).first()[0]
    if held in file_dates:
        others = [d for d in delivery_dates(spark, source_dir, [name]) if d < held and d not in file_dates]
        if others:
            load_feed(spark, source_dir, layer, name, others[-1], data_source)
        else:
            layer.drop(name)


def with_status(rows: DataFrame, delivered: DataFrame) -> DataFrame:
    """Processed results with ``status_id``, the status of the delivered row that each came from.  NULL keys are equal."""
    source = {"result_id": "resultId", "race_id": "raceId", "file_date": "file_date"}
    status = delivered.select(*[F.col(c).alias(f"_{k}") for k, c in source.items()], F.col("statusId").alias("status_id"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in source])
    return rows.join(status.dropDuplicates([f"_{k}" for k in source]), same, "left").drop(*[f"_{k}" for k in source])


def add_status(spark: SparkSession, source_dir: str, layer: Layer) -> None:
    """Give the stored results their finishing status, which earlier loads left out.

    The table stays; partitions with rows that lack a status are rewritten, so a backfill stopped midway goes on where
    it was, and another one changes nothing.
    """
    if "status_id" not in layer.read("results").columns:
        spark.sql(f"ALTER TABLE {layer.name('results')} ADD COLUMNS (status_id string)")
    lacking = layer.read("results").where("status_id is null").select("race_id")
    layer.change_partitions("results", feed("results").partition_by, lacking,
                            lambda old: with_status(old.drop("status_id"), read_feed(spark, source_dir, "results")))


def load_results_with_status(spark: SparkSession, source_dir: str, layer: Layer, file_date: str, data_source: str = "archive") -> None:
    """Load a delivery's results into a table that has the status."""
    delivered = read_delivery(spark, source_dir, "results", file_date)
    rows = with_status(shape_delivery(delivered, "results", data_source), delivered)
    upsert_table(layer, "results", rows, list(feed("results").processed_keys), feed("results").partition_by)


# Jobs over a folder of delivered feeds ------------------------------------------------------


def withdraw_delivery(spark: SparkSession, source_dir: str, file_date: str = "2026-05-17") -> DataFrame:
    """Load everything, then take one delivery back from all tables; the results that are left."""
    layer = fresh_layer(spark)
    load_all(spark, source_dir, layer)
    withdraw(spark, source_dir, layer, [file_date])
    return layer.read("results").select("result_id", "race_id", "driver_id", "constructor_id", "position", "points", "file_date")


def backfill_result_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all but the last delivery of results without their status, add it, then load the last one with it."""
    layer, dates = fresh_layer(spark), delivery_dates(spark, source_dir, ["results"])
    for d in dates[:-1]:
        load_feed(spark, source_dir, layer, "results", d)
    if dates[:-1]:
        add_status(spark, source_dir, layer)
    load_results_with_status(spark, source_dir, layer, dates[-1])
    return layer.read("results").select("result_id", "race_id", "driver_id", "constructor_id", "position", "points", "status_id", "file_date")


WITHDRAW_DELIVERY_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, position, points, file_date
FROM results WHERE file_date <> '2026-05-17'
QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
"""

BACKFILL_RESULT_STATUS_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, position, points,
       statusId AS status_id, file_date
FROM results QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
"""
