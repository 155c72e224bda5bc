"""A distributed global rank: ``1 +`` the number of rows with a strictly better value.

A window without a partition would sort every row in one task.  Instead rows are bucketed by
approximate quantile bounds of the value (equal values always share a bucket), each bucket is
ranked in its own window, and the rows in better buckets are added as an offset.  Only the bucket
counts (one row per bucket) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, value: str, name: str = "rank", descending: bool = True,
                buckets: int = 64) -> DataFrame:
    v = F.col(value)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.where(v.isNotNull()).agg(F.percentile_approx(value, probs, 10000).alias("b")).first()["b"] or []
    bounds = sorted(set(bounds))
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(v > F.lit(b), 1).otherwise(0)
    if descending:
        bucket = F.lit(len(bounds)) - bucket
    tagged = df.withColumn("_bucket", F.when(v.isNull(), F.lit(len(bounds) + 1)).otherwise(bucket))
    counts = sorted((r["_bucket"], r["n"]) for r in tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, seen = [], 0
    for b, n in counts:
        offsets.append((b, seen))
        seen += n
    offset_df = df.sparkSession.createDataFrame(offsets, "_bucket int, _offset long")
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    within = F.rank().over(Window.partitionBy("_bucket").orderBy(order))
    return (tagged.join(F.broadcast(offset_df), "_bucket")
            .withColumn(name, (F.col("_offset") + within).cast("int"))
            .drop("_bucket", "_offset"))
