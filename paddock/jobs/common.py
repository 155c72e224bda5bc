"""Shared loading for jobs: current processed tables read from a folder of delivered feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.current import current_feed
from paddock.plans import presentation as P


def current_tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return {n: current_feed(spark, source_dir, n) for n in names}


def current_race_results(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    """Presentation rows over the current state of all five feeds it needs."""
    t = current_tables(spark, source_dir, ["results", "races", "circuits", "drivers", "constructors"])
    return P.race_results(t["results"], t["races"], t["circuits"], t["drivers"], t["constructors"],
                          file_date=file_date)


def current_calculated_results(spark: SparkSession, source_dir: str) -> DataFrame:
    t = current_tables(spark, source_dir, ["results", "drivers", "constructors", "races"])
    return P.calculated_results(t["results"], t["drivers"], t["constructors"], t["races"])


# DuckDB SQL stating the current state of each feed, used by the reference SQL of the queries.
CURRENT_SQL = """
cur_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn
    FROM results) WHERE rn = 1),
cur_lap_times AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS rn
    FROM lap_times) WHERE rn = 1),
cur_pit_stops AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) AS rn
    FROM pit_stops) WHERE rn = 1),
cur_qualifying AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) AS rn
    FROM qualifying) WHERE rn = 1),
snap_races AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
snap_circuits AS (SELECT DISTINCT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
snap_drivers AS (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
snap_constructors AS (
  SELECT DISTINCT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)),
race_ts AS (
  SELECT raceId,
    CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND CAST(substr(time, 1, 2) AS INT) < 24 AND CAST(substr(time, 4, 2) AS INT) < 60
          AND CAST(substr(time, 7, 2) AS INT) < 60
         THEN make_timestamp(year(date), month(date), day(date), CAST(substr(time, 1, 2) AS BIGINT),
                             CAST(substr(time, 4, 2) AS BIGINT), CAST(substr(time, 7, 2) AS DOUBLE))
    END AS race_timestamp
  FROM snap_races),
rr AS (
  SELECT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name, ts.race_timestamp AS race_date,
         c.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
         r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position, r.file_date
  FROM cur_results r
  JOIN snap_races ra ON r.raceId = ra.raceId
  JOIN race_ts ts ON ts.raceId = ra.raceId
  JOIN snap_circuits c ON ra.circuitId = c.circuitId
  JOIN snap_drivers d ON r.driverId = d.driverId
  JOIN snap_constructors k ON r.constructorId = k.constructorId),
calc AS (
  SELECT ra.year AS race_year, k.name AS team_name, d.name.forename || ' ' || d.name.surname AS driver_name,
         r.position, r.points, 11 - r.position AS calculated_points
  FROM cur_results r
  JOIN snap_drivers d ON r.driverId = d.driverId
  JOIN snap_constructors k ON r.constructorId = k.constructorId
  JOIN snap_races ra ON r.raceId = ra.raceId
  WHERE r.position <= 10)
"""
