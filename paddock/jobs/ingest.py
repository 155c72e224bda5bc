"""Loading dated deliveries into the processed layer.

Dimensions are full snapshots and replace their table; races are stored partitioned by season.
Facts are increments: exact repeats are dropped and the rest is upserted on the natural key into
tables partitioned by race, rewriting only the races a delivery touches.  Every processed row also
carries ``data_source``, ``file_date`` and ``ingestion_date``.

Loads are idempotent: replaying a delivery leaves every table as it was apart from load times,
and a load stopped midway is finished by running the delivery again from its first feed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.operators.changes import one_row_per_key, upsert_table
from paddock.operators.storage import remove_staging
from paddock.operators.tables import Layer, id_range, partition_source
from paddock.session import work_dir
from paddock.sources.feeds import FACT, LOAD_ORDER, feed
from paddock.sources.landing import delivery_dates, read_delivery

LINEAGE = ["data_source", "file_date", "ingestion_date"]


class DeliveryLoadError(RuntimeError):
    """A feed of a delivery failed to load; the feeds before it are stored."""

    def __init__(self, feed_name: str, file_date: str, cause: Exception):
        super().__init__(f"loading {feed_name} of delivery {file_date} failed: {cause}")
        self.feed = feed_name
        self.file_date = file_date


def processed_columns(name: str) -> list[str]:
    return feed(name).processed_columns() + LINEAGE


def shape_delivery(delivered: DataFrame, name: str, data_source: str) -> DataFrame:
    """Delivered rows to processed rows with lineage columns."""
    spec = feed(name)
    if spec.kind == FACT:
        delivered = delivered.dropDuplicates()
    shaped = spec.to_processed(delivered)
    return shaped.select(*spec.processed_columns(), F.lit(data_source).alias("data_source"),
                         "file_date", F.current_timestamp().alias("ingestion_date"))


def shape_increment(delivered: DataFrame, name: str, data_source: str) -> DataFrame:
    """``shape_delivery`` for a fact that is going to be stored: checked for repeated keys and ordered by partition."""
    spec = feed(name)
    source = dict(spec.processed)
    near = id_range(source[partition_source(spec.partition_by)])
    return one_row_per_key(delivered, spec.keys, near).select(
        *[F.col(source[c]).alias(c) for c in spec.processed_columns()], F.lit(data_source).alias("data_source"), "file_date",
        F.current_timestamp().alias("ingestion_date"), F.col(near).alias(spec.partition_by))


def load_feed(spark: SparkSession, source_dir: str, layer: Layer, name: str, file_date: str,
              data_source: str = "archive") -> int:
    """Load one feed of one delivery; returns the number of delivered rows read."""
    spec, read = feed(name), Observation()
    delivered = read_delivery(spark, source_dir, name, file_date)
    if delivered.isEmpty():
        return 0
    delivered = delivered.observe(read, F.count(F.lit(1)).alias("rows"))
    if spec.kind == FACT:
        rows = shape_increment(delivered, name, data_source)
        upsert_table(layer, name, rows, list(spec.processed_keys), spec.partition_by, unique=True, clustered=True)
    else:
        layer.save(shape_delivery(delivered, name, data_source), name, spec.partition_by)
    return read.get["rows"]


def ingest_delivery(spark: SparkSession, source_dir: str, layer: Layer, file_date: str,
                    data_source: str = "archive", feeds=LOAD_ORDER) -> DataFrame:
    """Load the feeds of one delivery in order (dimensions first); rows read and stored per feed.

    Stops at the first failing feed with a ``DeliveryLoadError`` naming it.
    """
    report = []
    for name in feeds:
        try:
            rows_read = load_feed(spark, source_dir, layer, name, file_date, data_source)
        except Exception as exc:
            raise DeliveryLoadError(name, file_date, exc) from exc
        stored = layer.row_count(name) if layer.exists(name) else 0
        report.append((name, rows_read, stored))
    return spark.createDataFrame(report, "feed string, rows_read bigint, rows_stored bigint")


def load_all(spark: SparkSession, source_dir: str, layer: Layer, data_source: str = "archive",
             until: str | None = None) -> DataFrame:
    """Replay every delivery (up to ``until``) in date order into a freshly reset layer."""
    layer = Layer.prepare(spark, layer.database, layer.location, reset=True)
    for d in delivery_dates(spark, source_dir):
        if until is not None and d > until:
            break
        ingest_delivery(spark, source_dir, layer, d, data_source)
    return stored_counts(layer)


def stored_counts(layer: Layer) -> DataFrame:
    rows = [(n, layer.row_count(n) if layer.exists(n) else 0) for n in LOAD_ORDER]
    return layer.spark.createDataFrame(rows, "feed string, rows_stored bigint")


def fresh_layer(spark: SparkSession, label: str = "processed") -> Layer:
    """A new, empty layer in the shared working folder."""
    database = f"{label}_{uuid.uuid4().hex[:10]}"
    return Layer.prepare(spark, database, work_dir(spark, label))


def stored_table(layer: Layer, name: str) -> DataFrame:
    """A processed table with its columns in processed order (partition column in place)."""
    return layer.read(name).select(*processed_columns(name))


def changed_rows(before: DataFrame, after: DataFrame, ignore=("ingestion_date",)) -> DataFrame:
    """Rows present in one state and not the other (as multisets), ignoring ``ignore`` columns."""
    cols = [c for c in before.columns if c not in ignore]
    both = before.select(*cols, F.lit(-1).alias("_n")).unionByName(after.select(*cols, F.lit(1).alias("_n")))
    differing = both.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return differing.select(*cols, F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_n")).drop("_n")


# Jobs over a folder of delivered feeds ------------------------------------------------------


def _first_date(spark, source_dir, name):
    return delivery_dates(spark, source_dir, [name])[0]


def _last_date(spark, source_dir, name):
    return delivery_dates(spark, source_dir, [name])[-1]


def load_dimension(spark: SparkSession, source_dir: str, name: str, file_date: str | None = None,
                   data_source: str = "archive") -> DataFrame:
    """Load one delivery's dimension snapshot into a new processed layer; the stored table."""
    layer = fresh_layer(spark)
    load_feed(spark, source_dir, layer, name, file_date or _first_date(spark, source_dir, name), data_source)
    return stored_table(layer, name)


def load_fact(spark: SparkSession, source_dir: str, name: str, file_date: str | None = None,
              data_source: str = "archive") -> DataFrame:
    """Upsert every delivery of a fact feed up to ``file_date`` in order; the stored table."""
    layer = fresh_layer(spark)
    until = file_date or _last_date(spark, source_dir, name)
    for d in delivery_dates(spark, source_dir, [name]):
        if d <= until:
            load_feed(spark, source_dir, layer, name, d, data_source)
    return stored_table(layer, name)


def ingest_circuits(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    return load_dimension(spark, source_dir, "circuits", file_date)


def ingest_races(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    return load_dimension(spark, source_dir, "races", file_date)


def ingest_constructors(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    return load_dimension(spark, source_dir, "constructors", file_date)


def ingest_drivers(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    return load_dimension(spark, source_dir, "drivers", file_date)


def ingest_results(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    return load_fact(spark, source_dir, "results", file_date)


def ingest_pit_stops(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    return load_fact(spark, source_dir, "pit_stops", file_date)


def ingest_lap_times(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    return load_fact(spark, source_dir, "lap_times", file_date)


def ingest_qualifying(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    return load_fact(spark, source_dir, "qualifying", file_date)


def ingest_one_delivery(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    """Load earlier deliveries, then one delivery (the first by default), reporting per feed."""
    dates = delivery_dates(spark, source_dir)
    target = file_date or dates[0]
    layer = fresh_layer(spark)
    for d in dates:
        if d < target:
            ingest_delivery(spark, source_dir, layer, d)
    return ingest_delivery(spark, source_dir, layer, target)


def load_all_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_all(spark, source_dir, fresh_layer(spark))


def _snapshot_tables(spark: SparkSession, layer: Layer) -> tuple[str, dict[str, DataFrame]]:
    """Copy each processed table to a working folder, so it can be compared after a change."""
    root = work_dir(spark, "before")
    copies = {}
    for name in LOAD_ORDER:
        stored_table(layer, name).write.parquet(f"{root}/{name}")
        copies[name] = spark.read.parquet(f"{root}/{name}")
    return root, copies


def _change_report(spark: SparkSession, layer: Layer, before: tuple[str, dict[str, DataFrame]]) -> DataFrame:
    """Rows stored and rows changed per feed; the copies are removed once counted."""
    root, copies = before
    rows = []
    try:
        for name in LOAD_ORDER:
            after = stored_table(layer, name)
            rows.append((name, after.count(), changed_rows(copies[name], after).count()))
    finally:
        remove_staging(spark, root)
    return spark.createDataFrame(rows, "feed string, rows_stored bigint, rows_changed bigint")


def rerun_delivery(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    """Load everything, then load one delivery (the latest by default) again; count changed rows."""
    layer = fresh_layer(spark)
    load_all(spark, source_dir, layer)
    target = file_date or delivery_dates(spark, source_dir)[-1]
    before = _snapshot_tables(spark, layer)
    ingest_delivery(spark, source_dir, layer, target)
    return _change_report(spark, layer, before)


def resume_interrupted_load(spark: SparkSession, source_dir: str, stop_after: str = "results") -> DataFrame:
    """Stop the latest delivery after ``stop_after`` is stored, run it again from the start, and
    compare every table with an uninterrupted full load."""
    dates = delivery_dates(spark, source_dir)
    uninterrupted = fresh_layer(spark)
    load_all(spark, source_dir, uninterrupted)
    expected = _snapshot_tables(spark, uninterrupted)
    layer = fresh_layer(spark)
    load_all(spark, source_dir, layer, until=dates[-2] if len(dates) > 1 else "")
    order = list(LOAD_ORDER)
    ingest_delivery(spark, source_dir, layer, dates[-1], feeds=order[:order.index(stop_after) + 1])
    ingest_delivery(spark, source_dir, layer, dates[-1])
    return _change_report(spark, layer, expected)


def partition_profile(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    """Partitions of the stored races table (latest delivery by default) with their row counts."""
    layer = fresh_layer(spark)
    load_feed(spark, source_dir, layer, "races", file_date or _last_date(spark, source_dir, "races"))
    return layer.partition_profile("races", "race_year")


def layer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kind, column count and row count of each processed table after loading every delivery."""
    layer = fresh_layer(spark)
    load_all(spark, source_dir, layer)
    return layer.profile()



def _stored_count_sql(name: str, upto: str) -> str:
    """Rows a processed table holds once every delivery up to ``upto`` (a SQL date expression) is
    loaded: a dimension keeps that snapshot's rows as delivered, a fact one row per natural key."""
    spec = feed(name)
    if spec.kind != FACT:
        return f"SELECT count(*) FROM {name} WHERE file_date = (SELECT max(file_date) FROM {name} WHERE file_date <= {upto})"
    keys = ", ".join(spec.keys)
    return f"SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {name} WHERE file_date <= {upto})"


_LAST = "(SELECT max(file_date) FROM results)"
_FIRST = "(SELECT min(file_date) FROM results)"

LOAD_ALL_DELIVERIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feed, ({_stored_count_sql(n, _LAST)}) AS rows_stored" for n in LOAD_ORDER)

INGEST_DELIVERY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feed, (SELECT count(*) FROM {n} WHERE file_date = {_FIRST}) AS rows_read, "
    f"({_stored_count_sql(n, _FIRST)}) AS rows_stored" for n in LOAD_ORDER)

RERUN_DELIVERY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feed, ({_stored_count_sql(n, _LAST)}) AS rows_stored, CAST(0 AS BIGINT) AS rows_changed"
    for n in LOAD_ORDER)

RESUME_INTERRUPTED_LOAD_SQL = RERUN_DELIVERY_SQL

PARTITION_PROFILE_SQL = """
SELECT year AS race_year, count(*) AS rows FROM races
WHERE file_date = (SELECT max(file_date) FROM races) GROUP BY year
"""

LAYER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, 'MANAGED' AS kind, {len(processed_columns(n))} AS columns, "
    f"({_stored_count_sql(n, _LAST)}) AS rows" for n in LOAD_ORDER)
