"""Versioning jobs: turning a stored plain table into a versioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.ingest import load_fact
from paddock.operators.history import VersionedTable
from paddock.session import work_dir


def start_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the processed results as a plain Parquet folder, convert that folder in place into a
    versioned table, and read its version 0."""
    folder = work_dir(spark, "results-plain")
    load_fact(spark, source_dir, "results").write.parquet(folder)
    table = VersionedTable.convert(spark, folder)
    return table.as_of_version(0).select("result_id", "race_id", "driver_id", "position", "points", "file_date")


START_HISTORY_SQL = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn FROM results) WHERE rn = 1)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points, file_date FROM cur
"""
