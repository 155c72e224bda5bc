"""Keeping presentation tables current one delivery at a time.

Race results are upserted per delivery on (race, driver name); standings recompute, in full, only
the seasons a delivery touched and replace those season partitions; calculated results are merged
on (race, driver id) with audit dates.  Every stored presentation table is partitioned by season,
the column its readers filter on, so each refresh rewrites a few season folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.ingest import fresh_layer
from paddock.operators.changes import merge_table, upsert_table
from paddock.operators.current import latest_snapshot
from paddock.operators.tables import Layer, scope_partitions
from paddock.plans import presentation as P
from paddock.plans.checks import deduplicate
from paddock.sources.feeds import feed
from paddock.sources.landing import delivery_dates, read_delivery, read_feed

STANDINGS = {
    "driver": P.driver_standings,
    "driver_team": P.driver_team_standings,
    "constructor": P.constructor_standings,
}
STANDINGS_COLUMNS = {
    "driver": ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"],
    "driver_team": ["race_year", "driver_name", "driver_nationality", "team", "total_points", "wins", "rank"],
    "constructor": ["race_year", "team", "total_points", "wins", "rank"],
}


def _snapshot(spark: SparkSession, source_dir: str, name: str, file_date: str) -> DataFrame:
    return feed(name).to_processed(latest_snapshot(read_feed(spark, source_dir, name), file_date))


def delivery_race_results(spark: SparkSession, source_dir: str, file_date: str) -> DataFrame:
    """One delivery's results shaped as presentation rows with that delivery's dimension snapshots,
    one row per (race, driver name): the lowest result id."""
    res = (feed("results").to_processed(read_delivery(spark, source_dir, "results", file_date).dropDuplicates())
           .withColumn("_result_id", F.col("result_id")))
    rows = P.race_results(res, *[_snapshot(spark, source_dir, n, file_date)
                                 for n in ("races", "circuits", "drivers", "constructors")],
                          keep_columns=["_result_id"])
    return deduplicate(rows, ["race_id", "driver_name"], F.col("_result_id").asc()).drop("_result_id")


def refresh_race_results_table(spark: SparkSession, source_dir: str, layer: Layer, file_date: str) -> None:
    rows = delivery_race_results(spark, source_dir, file_date)
    upsert_table(layer, "race_results", rows, ["race_id", "driver_name"], "race_year")


def refresh_standings_table(layer: Layer, kind: str, file_date: str) -> None:
    """Recompute, in full, the seasons that ``file_date`` touched and replace those seasons."""
    rr = layer.read("race_results")
    touched = rr.where(F.col("file_date") == F.lit(file_date)).select("race_year").distinct()
    seasons = scope_partitions(rr, "race_year", touched)
    table = f"{kind}_standings"
    layer.overwrite_partitions(STANDINGS[kind](seasons), table, "race_year")


def refresh_race_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay every delivery into a stored race-results table; the final table."""
    layer = fresh_layer(spark, "presentation")
    for d in delivery_dates(spark, source_dir, ["results"]):
        refresh_race_results_table(spark, source_dir, layer, d)
    return layer.read("race_results").select(*P.RACE_RESULTS_COLUMNS, "created_date")


def refresh_standings(spark: SparkSession, source_dir: str, kind: str = "driver") -> DataFrame:
    """Replay every delivery, refreshing race results and then the touched seasons' standings."""
    layer = fresh_layer(spark, "presentation")
    for d in delivery_dates(spark, source_dir, ["results"]):
        refresh_race_results_table(spark, source_dir, layer, d)
        refresh_standings_table(layer, kind, d)
    return layer.read(f"{kind}_standings").select(*STANDINGS_COLUMNS[kind])


CALCULATED_WIDE_COLUMNS = ["race_id", "driver_id", "race_year", "team_name", "driver_name", "position",
                           "points", "calculated_points", "created_date", "updated_date"]


def delivery_calculated_results(spark: SparkSession, source_dir: str, file_date: str) -> DataFrame:
    """One delivery's top-ten rows with that delivery's snapshots, lowest result id per race and driver."""
    res = feed("results").to_processed(read_delivery(spark, source_dir, "results", file_date).dropDuplicates())
    calc = P.calculated_results(res, *[_snapshot(spark, source_dir, n, file_date)
                                       for n in ("drivers", "constructors", "races")], keep_ids=True)
    return deduplicate(calc, ["race_id", "driver_id"], F.col("result_id").asc()).drop("result_id")


def refresh_calculated_table(spark: SparkSession, source_dir: str, layer: Layer, file_date: str) -> None:
    now = F.current_timestamp()
    src = delivery_calculated_results(spark, source_dir, file_date)
    table = "calculated_race_results"
    if not layer.exists(table):
        first = src.select(*[c for c in CALCULATED_WIDE_COLUMNS if c in src.columns],
                           now.alias("created_date"), F.lit(None).cast("timestamp").alias("updated_date"))
        layer.save(first.select(*CALCULATED_WIDE_COLUMNS), table, "race_year")
        return
    values = ["race_year", "team_name", "driver_name", "position", "points", "calculated_points"]
    on_match = {c: F.col(f"s.{c}") for c in values}
    on_match["updated_date"] = now
    on_insert = {c: F.col(f"s.{c}") for c in ["race_id", "driver_id"] + values}
    on_insert["created_date"] = now
    merge_table(layer, table, src, ["race_id", "driver_id"], "race_year", on_match, on_insert)


def refresh_calculated_results(spark: SparkSession, source_dir: str) -> DataFrame:
    layer = fresh_layer(spark, "presentation")
    for d in delivery_dates(spark, source_dir, ["results"]):
        refresh_calculated_table(spark, source_dir, layer, d)
    return layer.read("calculated_race_results").select(*CALCULATED_WIDE_COLUMNS)


# The stored race results after every delivery is upserted: each delivery's rows joined with that
# delivery's snapshots, one row per (race, driver name) with the lowest result id, the latest
# delivery winning per named pair, and rows without a driver name always kept.
REFRESHED_RACE_RESULTS_SQL = """
rs AS (SELECT DISTINCT * FROM results),
per_delivery AS (
  SELECT r.file_date, r.resultId, r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
         CASE WHEN regexp_full_match(ra.time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND CAST(substr(ra.time, 1, 2) AS INT) < 24 AND CAST(substr(ra.time, 4, 2) AS INT) < 60
               AND CAST(substr(ra.time, 7, 2) AS INT) < 60
              THEN make_timestamp(year(ra.date), month(ra.date), day(ra.date), CAST(substr(ra.time, 1, 2) AS BIGINT),
                                  CAST(substr(ra.time, 4, 2) AS BIGINT), CAST(substr(ra.time, 7, 2) AS DOUBLE))
         END AS race_date,
         c.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, k.name AS team, r.grid, r.fastestLap AS fastest_lap,
         r.time AS race_time, r.points, r.position
  FROM rs r
  JOIN (SELECT DISTINCT * FROM races) ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  JOIN (SELECT DISTINCT * FROM circuits) c ON c.circuitId = ra.circuitId AND c.file_date = r.file_date
  JOIN (SELECT DISTINCT * FROM drivers) d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN (SELECT DISTINCT * FROM constructors) k ON k.constructorId = r.constructorId AND k.file_date = r.file_date),
dedup AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, race_id, driver_name ORDER BY resultId) AS k
    FROM per_delivery) WHERE k = 1),
refreshed AS (
  SELECT * EXCLUDE (z) FROM (
    SELECT *, row_number() OVER (PARTITION BY race_id, driver_name ORDER BY file_date DESC) AS z
    FROM dedup WHERE driver_name IS NOT NULL) WHERE z = 1
  UNION ALL SELECT * FROM dedup WHERE driver_name IS NULL)
"""

REFRESHED_RACE_RESULTS_ROWS_SQL = "WITH " + REFRESHED_RACE_RESULTS_SQL + """
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number, driver_nationality,
       team, grid, fastest_lap, race_time, points, position, file_date
FROM refreshed
"""

REFRESH_STANDINGS_SQL = "WITH " + REFRESHED_RACE_RESULTS_SQL + """,
agg AS (
  SELECT race_year, driver_name, driver_nationality, sum(CAST(points AS DOUBLE)) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM refreshed GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INT) AS rank FROM agg
"""
