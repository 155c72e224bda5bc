"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write the rows to the cluster's shared folder and read them back.

    Everything built on the result starts from the files, so neither a lost executor nor a second
    use computes the rows again.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
