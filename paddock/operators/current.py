"""Current state of delivered feeds.

Facts: for each natural key, the row of its latest delivery (exact repeats once).  Within one
delivery rows with equal key are identical, so ranking by ``file_date`` and keeping the first row
is exact.  Spark plans ``row_number() = 1`` as a window group limit, which trims rows before the
shuffle on the key.

Dimensions: every delivery repeats the whole table, so the current dimension is the latest
snapshot with identical repeated rows once.  The latest date is a scalar subquery, pushed into
the Parquet scan as a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.tables import id_range, partition_source, with_partition
from paddock.sources.feeds import DIMENSION, feed
from paddock.sources.landing import read_feed


def latest_per_key(df: DataFrame, keys, order_col: str = "file_date") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_snapshot(df: DataFrame, file_date: str | None = None, keys=None) -> DataFrame:
    """Rows of one snapshot (the latest by default), identical repeated rows once.

    Within a snapshot, rows with equal key are copies, so with ``keys`` the rows are deduplicated
    on the key alone; Spark then reads only the columns the caller uses.
    """
    if file_date is None:
        target = df.select(F.max("file_date")).scalar()
    else:
        target = F.lit(file_date)
    snap = df.where(F.col("file_date") == target)
    return snap.dropDuplicates(list(keys)) if keys else snap.dropDuplicates()


def current_feed(spark: SparkSession, source_dir: str, name: str, processed: bool = True,
                 snapshot_date: str | None = None) -> DataFrame:
    """Current state of a feed, shaped to processed columns unless ``processed`` is False."""
    spec = feed(name)
    raw = read_feed(spark, source_dir, name)
    if spec.kind == DIMENSION:
        cur = latest_snapshot(raw, snapshot_date, spec.keys)
    else:
        cur = latest_per_key(raw, spec.keys)
    return spec.to_processed(cur) if processed else cur


def state_after(spark: SparkSession, source_dir: str, name: str, file_date: str,
                processed: bool = True) -> DataFrame:
    """A feed's state once every delivery up to ``file_date`` is loaded."""
    spec = feed(name)
    raw = read_feed(spark, source_dir, name)
    if spec.kind == DIMENSION:
        cur = latest_snapshot(raw, file_date)
    else:
        cur = latest_per_key(raw.where(F.col("file_date") <= F.lit(file_date)), spec.keys)
    return spec.to_processed(cur) if processed else cur


def state_to_store(spark: SparkSession, source_dir: str, name: str, file_date: str | None = None) -> DataFrame:
    """A fact's current rows, or those after a delivery, with the partition column of its table and ordered by it.

    Rows of a key lie in one partition, so the shuffle that brings a partition together also serves the ranking by key.
    """
    spec = feed(name)
    source = dict(spec.processed)
    near = id_range(source[partition_source(spec.partition_by)])
    raw = read_feed(spark, source_dir, name)
    if file_date is not None:
        raw = raw.where(F.col("file_date") <= F.lit(file_date))
    latest = latest_per_key(with_partition(raw, near).repartition(near), [near, *spec.keys])
    return latest.select(*[F.col(source[c]).alias(c) for c in spec.processed_columns()], "file_date", F.col(near).alias(spec.partition_by))
