"""Readers for delivered feeds kept as columnar tables with a ``file_date`` column.

A landing folder holds one Parquet table per feed; each row carries the dated delivery it came in.
Reads always apply the feed's declared schema, so a drifting file cannot silently change types,
and filters on ``file_date`` are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paddock.sources.feeds import feed


def feed_schema(name: str) -> StructType:
    """Declared schema of a feed as landed: its delivered columns plus ``file_date``."""
    return StructType(feed(name).schema.fields + [StructField("file_date", StringType())])


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """All deliveries of one feed."""
    return spark.read.schema(feed_schema(name)).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_delivery(spark: SparkSession, source_dir: str, name: str, file_date: str) -> DataFrame:
    """One dated delivery of one feed."""
    return read_feed(spark, source_dir, name).where(F.col("file_date") == F.lit(file_date))


def delivery_dates(spark: SparkSession, source_dir: str, names=None) -> list[str]:
    """Dates of all deliveries, ascending.  Reads only the ``file_date`` column of each feed."""
    from paddock.sources.feeds import LOAD_ORDER

    frames = [read_feed(spark, source_dir, n).select("file_date") for n in (names or LOAD_ORDER)]
    dates = frames[0]
    for other in frames[1:]:
        dates = dates.unionByName(other)
    return sorted(r.file_date for r in dates.distinct().collect() if r.file_date is not None)
