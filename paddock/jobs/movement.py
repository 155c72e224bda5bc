"""What deliveries change in the presentation tables: who moved in the championship, and which stored rows are out of date."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.common import CURRENT_SQL, current_tables
from paddock.jobs.ingest import fresh_layer, load_feed
from paddock.jobs.refresh import REFRESHED_RACE_RESULTS_SQL, STANDINGS_COLUMNS, refresh_race_results_table
from paddock.operators.tables import Layer, staged
from paddock.plans import presentation as P
from paddock.plans.checks import deduplicate
from paddock.sources.feeds import DIMENSIONS, feed
from paddock.sources.landing import delivery_dates

STANDING = ["race_year", "driver_name", "driver_nationality"]
MEASURES = {"points": "total_points", "wins": "wins", "rank": "rank"}


def standings_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Drivers of a season whose points, wins or rank differ, or whom only one side has.  NULL equals NULL."""
    b, a = before.withColumn("held", F.lit(True)).alias("b"), after.withColumn("held", F.lit(True)).alias("a")
    same = reduce(and_, [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in STANDING])
    moved = ~reduce(and_, [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in [*MEASURES.values(), "held"]])
    return b.join(a, same, "full_outer").where(moved).select(
        *[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in STANDING],
        *[F.col(f"{side}.{c}").alias(f"{name}_{when}") for name, c in MEASURES.items() for side, when in (("b", "before"), ("a", "after"))])


def load_and_compare(spark: SparkSession, source_dir: str, processed: Layer, reports: Layer, file_date: str) -> None:
    """Load a delivery, rebuild race results and driver standings, and store what moved in the standings.

    Everything is rebuilt, since a renamed driver or team changes all seasons.  The first delivery moves nothing, and a
    delivery that is loaded again leaves its report as it is.
    """
    for name in (*DIMENSIONS, "results"):
        load_feed(spark, source_dir, processed, name, file_date)
    dims = {n: processed.read(n).dropDuplicates(list(feed(n).processed_keys)) for n in DIMENSIONS}
    reports.save(P.race_results(processed.read("results"), dims["races"], dims["circuits"], dims["drivers"], dims["constructors"]),
                 "race_results", "race_year")
    with staged(P.driver_standings(reports.read("race_results")).select(STANDINGS_COLUMNS["driver"]), "standings") as after:
        before = reports.read("driver_standings") if reports.exists("driver_standings") else after
        with staged(standings_changes(before, after).withColumn("file_date", F.lit(file_date)), "movement") as moved:
            reports.overwrite_partitions(moved, "standings_movement", "file_date")
        reports.save(after, "driver_standings", "race_year")


def find_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Races and drivers at which stored race results differ from rebuilt ones, with the columns that do."""
    keys = ["race_id", "driver_name"]
    s, r = (rows.where("driver_name is not null").withColumn("held", F.lit(True)).alias(side) for rows, side in ((stored, "s"), (rebuilt, "r")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c))
                                          for c in sorted(set(P.RACE_RESULTS_COLUMNS) - set(keys))]))
    difference = (F.when(F.col("r.held").isNull(), "stored only").when(F.col("s.held").isNull(), "rebuilt only")
                  .when(F.size(differing) > 0, "changed"))
    return (s.join(r, keys, "full_outer").select(*keys, difference.alias("difference"), differing.alias("changed_columns"))
            .where("difference is not null")
            .withColumn("changed_columns", F.when(F.col("difference") == "changed", F.col("changed_columns"))))


# Jobs over a folder of delivered feeds ------------------------------------------------------


def standings_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivery in order; who moved in a season's standings with each."""
    processed, reports = fresh_layer(spark), fresh_layer(spark, "presentation")
    for d in delivery_dates(spark, source_dir, [*DIMENSIONS, "results"]):
        load_and_compare(spark, source_dir, processed, reports, d)
    return reports.read("standings_movement").select(
        "file_date", *STANDING, *[f"{name}_{when}" for name in MEASURES for when in ("before", "after")])


def presentation_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race results stored delivery by delivery against a full rebuild from the current tables."""
    layer = fresh_layer(spark, "presentation")
    for d in delivery_dates(spark, source_dir, ["results"]):
        refresh_race_results_table(spark, source_dir, layer, d)
    t = current_tables(spark, source_dir, ["results", *DIMENSIONS])
    rebuilt = P.race_results(t["results"].withColumn("_result_id", F.col("result_id")), t["races"], t["circuits"], t["drivers"],
                             t["constructors"], keep_columns=["_result_id"])
    return find_drift(layer.read("race_results"), deduplicate(rebuilt, ["race_id", "driver_name"], F.col("_result_id").asc()))


STANDINGS_MOVEMENT_SQL = """
WITH dates AS (
  SELECT file_date AS d, lag(file_date) OVER (ORDER BY file_date) AS previous FROM (
    SELECT file_date FROM results UNION SELECT file_date FROM races UNION SELECT file_date FROM circuits
    UNION SELECT file_date FROM drivers UNION SELECT file_date FROM constructors)),
state AS (
  SELECT d, r.* FROM dates JOIN results r ON r.file_date <= d
  QUALIFY row_number() OVER (PARTITION BY d, resultId, raceId ORDER BY r.file_date DESC) = 1),
totals AS (
  SELECT s.d, ra.year AS race_year, d.name.forename || ' ' || d.name.surname AS driver_name, d.nationality AS driver_nationality,
         sum(CAST(s.points AS DOUBLE)) AS points, CAST(count(*) FILTER (WHERE s.position = 1) AS BIGINT) AS wins
  FROM state s
  JOIN (SELECT DISTINCT * FROM races) ra ON ra.raceId = s.raceId AND ra.file_date = s.d
  JOIN (SELECT DISTINCT * FROM circuits) c ON c.circuitId = ra.circuitId AND c.file_date = s.d
  JOIN (SELECT DISTINCT * FROM drivers) d ON d.driverId = s.driverId AND d.file_date = s.d
  JOIN (SELECT DISTINCT * FROM constructors) k ON k.constructorId = s.constructorId AND k.file_date = s.d
  GROUP BY ALL),
standings AS (SELECT *, CAST(rank() OVER (PARTITION BY d, race_year ORDER BY points DESC, wins DESC) AS INT) AS rank FROM totals),
sides AS (
  SELECT d, race_year, driver_name, driver_nationality, NULL AS b, {'p': points, 'w': wins, 'r': rank} AS a
  FROM standings WHERE d > (SELECT min(d) FROM dates)
  UNION ALL
  SELECT dates.d, race_year, driver_name, driver_nationality, {'p': points, 'w': wins, 'r': rank}, NULL
  FROM standings JOIN dates ON standings.d = dates.previous)
SELECT d AS file_date, race_year, driver_name, driver_nationality, max(b).p AS points_before, max(a).p AS points_after,
       max(b).w AS wins_before, max(a).w AS wins_after, max(b).r AS rank_before, max(a).r AS rank_after
FROM sides GROUP BY d, race_year, driver_name, driver_nationality
HAVING max(a) IS DISTINCT FROM max(b)
"""

PRESENTATION_DRIFT_SQL = f"""
WITH {CURRENT_SQL}, {REFRESHED_RACE_RESULTS_SQL},
rebuilt AS (
  SELECT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name, ts.race_timestamp AS race_date, c.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number, d.nationality AS driver_nationality,
         k.name AS team, r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position, r.file_date
  FROM cur_results r JOIN snap_races ra ON r.raceId = ra.raceId JOIN race_ts ts ON ts.raceId = ra.raceId
  JOIN snap_circuits c ON ra.circuitId = c.circuitId JOIN snap_drivers d ON r.driverId = d.driverId
  JOIN snap_constructors k ON r.constructorId = k.constructorId
  WHERE d.name.forename || ' ' || d.name.surname IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.raceId, d.name.forename || ' ' || d.name.surname ORDER BY r.resultId) = 1),
compared AS (
  SELECT race_id, driver_name, s.race_id IS NULL AS is_new, r.race_id IS NULL AS is_old, list_filter([
    {", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in sorted(set(P.RACE_RESULTS_COLUMNS) - {"race_id", "driver_name"}))}
    ], lambda c: c IS NOT NULL) AS columns
  FROM (SELECT * FROM refreshed WHERE driver_name IS NOT NULL) s FULL JOIN rebuilt r USING (race_id, driver_name))
SELECT race_id, driver_name, CASE WHEN is_new THEN 'rebuilt only' WHEN is_old THEN 'stored only' ELSE 'changed' END AS difference,
       CASE WHEN NOT is_new AND NOT is_old THEN columns END AS changed_columns
FROM compared WHERE len(columns) > 0
"""
