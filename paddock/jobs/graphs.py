"""Graph jobs over current results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.current import current_feed
from paddock.plans import graphs as G


def teammate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.teammate_components(current_feed(spark, source_dir, "results"))


def driver_beat_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.beat_rank(current_feed(spark, source_dir, "results"))
