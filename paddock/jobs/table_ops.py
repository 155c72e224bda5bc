"""Table operations on stored tables: partition overwrite, append, create-once, views, bound SQL
parameters, insert-only merge, in-place update, delete, and validated loads with quarantine.

Each job builds the stored table it works on in a fresh layer of the shared working folder, applies
the operation, and returns the stored table.  ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.common import CURRENT_SQL, current_race_results
from paddock.jobs.ingest import fresh_layer
from paddock.operators.changes import delete_from_table, insert_missing_into_table, update_table
from paddock.operators.current import state_after, state_to_store
from paddock.plans import presentation as P
from paddock.session import work_dir
from paddock.sources.feeds import feed
from paddock.sources.landing import delivery_dates, read_delivery, read_feed

RR = P.RACE_RESULTS_COLUMNS


def overwrite_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the first delivery's presentation rows by season, then replace only the seasons
    present in the latest delivery's rows."""
    dates = delivery_dates(spark, source_dir, ["results"])
    layer = fresh_layer(spark, "presentation")
    layer.overwrite_partitions(current_race_results(spark, source_dir, dates[0]), "race_results", "race_year")
    layer.overwrite_partitions(current_race_results(spark, source_dir, dates[-1]), "race_results", "race_year")
    return layer.read("race_results").select(*RR)


_RR_COLS = ", ".join(RR)

OVERWRITE_PARTITIONS_SQL = "WITH " + CURRENT_SQL + f""",
t AS (SELECT * FROM rr WHERE file_date = (SELECT min(file_date) FROM results)),
s AS (SELECT * FROM rr WHERE file_date = (SELECT max(file_date) FROM results))
SELECT {_RR_COLS} FROM t WHERE race_year NOT IN (SELECT race_year FROM s)
UNION ALL SELECT {_RR_COLS} FROM s
"""


def append_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the second delivery's presentation rows, then append the third delivery's twice."""
    dates = delivery_dates(spark, source_dir, ["results"])
    layer = fresh_layer(spark, "presentation")
    layer.save(current_race_results(spark, source_dir, dates[1]).select(*RR), "race_results")
    extra = current_race_results(spark, source_dir, dates[2]).select(*reversed(RR))
    layer.append(extra, "race_results")
    layer.append(extra, "race_results")
    return layer.read("race_results").select(*RR)


APPEND_ROWS_SQL = "WITH " + CURRENT_SQL + f""",
d AS (SELECT DISTINCT file_date FROM results),
n AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS k FROM d)
SELECT {_RR_COLS} FROM rr WHERE file_date = (SELECT file_date FROM n WHERE k = 2)
UNION ALL SELECT {_RR_COLS} FROM rr WHERE file_date = (SELECT file_date FROM n WHERE k = 3)
UNION ALL SELECT {_RR_COLS} FROM rr WHERE file_date = (SELECT file_date FROM n WHERE k = 3)
"""


def _calculated_after(spark: SparkSession, source_dir: str, file_date: str) -> DataFrame:
    t = {n: state_after(spark, source_dir, n, file_date) for n in ("results", "drivers", "constructors", "races")}
    return P.calculated_results(t["results"], t["drivers"], t["constructors"], t["races"])


def create_table_as(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a calculated-results table from the first delivery's state; a second create after
    every delivery is loaded finds the table and changes nothing."""
    dates = delivery_dates(spark, source_dir)
    layer = fresh_layer(spark, "presentation")
    layer.create_as(_calculated_after(spark, source_dir, dates[0]), "calculated")
    layer.create_as(_calculated_after(spark, source_dir, dates[-1]), "calculated")
    return layer.read("calculated")


CREATE_TABLE_AS_SQL = """
WITH first AS (SELECT min(file_date) AS d FROM results),
r AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn
        FROM results WHERE file_date <= (SELECT d FROM first)) WHERE rn = 1),
dr AS (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT d FROM first)),
co AS (SELECT DISTINCT * FROM constructors WHERE file_date = (SELECT d FROM first)),
ra AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT d FROM first))
SELECT ra.year AS race_year, co.name AS team_name, dr.name.forename || ' ' || dr.name.surname AS driver_name,
       r.position, r.points, CAST(11 - r.position AS INT) AS calculated_points
FROM r JOIN dr ON r.driverId = dr.driverId JOIN co ON r.constructorId = co.constructorId
JOIN ra ON r.raceId = ra.raceId WHERE r.position <= 10
"""


def session_views(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Expose one season's driver standings as a session view, an application-wide view and a
    stored view; read the application-wide view back from a second session."""
    layer = fresh_layer(spark, "presentation")
    layer.save(P.driver_standings(current_race_results(spark, source_dir)), "driver_standings", "race_year")
    standings = layer.read("driver_standings")
    y = year if year is not None else standings.agg(F.max("race_year")).first()[0]
    season = standings.where(F.col("race_year") == F.lit(y)).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank")
    view = f"standings_{layer.database}"
    season.createOrReplaceTempView(view)
    season.createOrReplaceGlobalTempView(view)
    spark.sql(f"CREATE OR REPLACE VIEW {layer.name('season_standings')} AS "
              f"SELECT race_year, driver_name, driver_nationality, total_points, wins, rank "
              f"FROM {layer.name('driver_standings')} WHERE race_year = {int(y)}")
    other = spark.newSession()
    return other.sql(f"SELECT * FROM global_temp.{view}")


SESSION_VIEWS_SQL = "WITH " + CURRENT_SQL + """,
agg AS (
  SELECT race_year, driver_name, driver_nationality, sum(CAST(points AS DOUBLE)) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM rr GROUP BY ALL),
st AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INT) AS rank
       FROM agg)
SELECT * FROM st WHERE race_year = (SELECT max(race_year) FROM rr)
"""


def parameterised_results(spark: SparkSession, source_dir: str, year: int | None = None,
                          driver_name: str | None = None) -> DataFrame:
    """One driver's presentation rows in one season, from SQL with bound parameters."""
    rr = current_race_results(spark, source_dir)
    if year is None:
        year = rr.agg(F.max("race_year")).first()[0]
    if driver_name is None:
        top = (rr.where((F.col("race_year") == F.lit(year)) & F.col("driver_name").isNotNull())
               .groupBy("driver_name").agg(F.sum("points").alias("p"))
               .orderBy(F.col("p").desc(), F.col("driver_name").asc()).limit(1).collect())
        driver_name = top[0][0] if top else None
    return spark.sql(f"SELECT {_RR_COLS} FROM {{rr}} WHERE race_year = :y AND driver_name = :n",
                     args={"y": year, "n": driver_name}, rr=rr)


PARAMETERISED_RESULTS_SQL = "WITH " + CURRENT_SQL + f""",
y AS (SELECT max(race_year) AS y FROM rr),
n AS (SELECT driver_name AS n FROM rr, y WHERE race_year = y.y AND driver_name IS NOT NULL
      GROUP BY driver_name ORDER BY sum(points) DESC, driver_name LIMIT 1)
SELECT {_RR_COLS} FROM rr, y, n WHERE rr.race_year = y.y AND rr.driver_name = n.n
"""

LAP_COLUMNS = ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "file_date"]


def insert_missing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store lap times up to the third delivery, then insert only new keys from the fourth."""
    dates = delivery_dates(spark, source_dir, ["lap_times"])
    layer_table = fresh_layer(spark)
    partition_by = feed("lap_times").partition_by
    laps = state_to_store(spark, source_dir, "lap_times", dates[-2]).select(*LAP_COLUMNS, partition_by)
    layer_table.save(laps, "lap_times", partition_by, clustered=True)
    source = feed("lap_times").to_processed(
        read_delivery(spark, source_dir, "lap_times", dates[-1]).dropDuplicates()).select(*LAP_COLUMNS)
    insert_missing_into_table(layer_table, "lap_times", source, ["race_id", "driver_id", "lap"], partition_by)
    return layer_table.read("lap_times").select(*LAP_COLUMNS)


INSERT_MISSING_ROWS_SQL = """
WITH n AS (SELECT file_date, row_number() OVER (ORDER BY file_date DESC) AS k
           FROM (SELECT DISTINCT file_date FROM lap_times)),
t AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS rn
        FROM lap_times WHERE file_date <= (SELECT file_date FROM n WHERE k = 2)) WHERE rn = 1),
s AS (SELECT DISTINCT * FROM lap_times WHERE file_date = (SELECT file_date FROM n WHERE k = 1))
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date FROM t
UNION ALL
SELECT raceId, driverId, lap, position, time, milliseconds, file_date FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.raceId = s.raceId AND t.driverId = s.driverId AND t.lap = s.lap)
"""


def _stored_results(spark: SparkSession, source_dir: str):
    layer = fresh_layer(spark)
    layer.save(state_to_store(spark, source_dir, "results"), "results", feed("results").partition_by, clustered=True)
    return layer


def update_points_from_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite points as ``11 - position`` for top-ten rows of the stored results table."""
    layer = _stored_results(spark, source_dir)
    update_table(layer, "results", F.col("position") <= 10,
                 {"points": F.lit(11) - F.col("position")}, feed("results").partition_by)
    return layer.read("results").select("result_id", "race_id", "position", "points")


UPDATE_POINTS_FROM_POSITION_SQL = "WITH " + CURRENT_SQL + """
SELECT resultId AS result_id, raceId AS race_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM cur_results
"""


def delete_low_finishers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete rows classified below tenth from the stored results; emptied partitions are dropped."""
    layer = _stored_results(spark, source_dir)
    delete_from_table(layer, "results", F.col("position") > 10, feed("results").partition_by)
    return layer.read("results").select("result_id", "race_id", "position", "points")


DELETE_LOW_FINISHERS_SQL = "WITH " + CURRENT_SQL + """
SELECT resultId AS result_id, raceId AS race_id, position, points FROM cur_results
WHERE NOT coalesce(position > 10, false)
"""


def quarantine_reason(drivers_known: str = "_known_driver"):
    """The first failed rule of a result row, or NULL when it passes."""
    return (F.when(F.col("result_id").isNull() | F.col("race_id").isNull(), F.lit("null_key"))
            .when(F.col("driver_id").isNull() | F.col(drivers_known).isNull(), F.lit("unknown_driver"))
            .when(F.col("constructor_id").isNull(), F.lit("null_constructor"))
            .when(F.col("points").isNull() | (F.col("points") < 0), F.lit("bad_points")))


def validate_results(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Current results with the reason each one fails validation (NULL when it passes); a
    driver must appear in the drivers snapshot of the result's own delivery."""
    known = (drivers.select(F.col("driverId").alias("driver_id"), "file_date").distinct()
             .withColumn("_known_driver", F.lit(True)))
    return (results.join(known, ["driver_id", "file_date"], "left")
            .withColumn("reason", quarantine_reason()).drop("_known_driver"))


def quarantine_bad_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split current results into the processed table and a quarantine table with reasons.

    The few failing rows are found and stored first, from the columns that the rules need.  All others go to the processed
    table in one pass.
    """
    layer, keys = fresh_layer(spark), list(feed("results").processed_keys)
    current = state_to_store(spark, source_dir, "results")
    checked = validate_results(current, read_feed(spark, source_dir, "drivers"))
    layer.save(checked.where(F.col("reason").isNotNull())
               .select("result_id", "race_id", "driver_id", "file_date", "reason"), "results_quarantine")
    failed = layer.read("results_quarantine")
    passed = current.dropna(subset=keys).join(failed.select(*keys), keys, "left_anti")
    layer.save(passed, "results", feed("results").partition_by, clustered=True)
    return failed


QUARANTINE_BAD_RESULTS_SQL = "WITH " + CURRENT_SQL + """,
k AS (SELECT DISTINCT driverId, file_date FROM drivers),
c AS (
  SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, r.file_date,
    CASE WHEN r.resultId IS NULL OR r.raceId IS NULL THEN 'null_key'
         WHEN r.driverId IS NULL OR k.driverId IS NULL THEN 'unknown_driver'
         WHEN r.constructorId IS NULL THEN 'null_constructor'
         WHEN r.points IS NULL OR r.points < 0 THEN 'bad_points' END AS reason
  FROM cur_results r LEFT JOIN k ON r.driverId = k.driverId AND r.file_date = k.file_date)
SELECT * FROM c WHERE reason IS NOT NULL
"""


PUBLISHED = [c for c in RR if c != "created_date"]


def publish_external_results(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the presentation rows as an external table in ``folder`` for tools that read the files.

    The table is dropped again; the rows are read from the files that stay.
    """
    folder = folder or work_dir(spark, "published")
    layer = fresh_layer(spark, "presentation")
    layer.publish(current_race_results(spark, source_dir).select(*PUBLISHED), "published_results", folder)
    layer.drop("published_results")
    return spark.read.parquet(folder)


PUBLISH_EXTERNAL_RESULTS_SQL = "WITH " + CURRENT_SQL + f"""
SELECT {", ".join(PUBLISHED)} FROM rr
"""

DECLARED = """race_year int, race_name string, race_date timestamp, circuit_location string, driver_name string,
driver_number int, driver_nationality string, team string, grid int, fastest_lap int, race_time string, points float,
position int, created_date timestamp"""


def declare_results_table(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Declare empty typed results tables, one managed and one external in ``folder``, and fill them by column name.

    Declaring them again changes nothing.
    """
    layer = fresh_layer(spark, "presentation")
    tables = {"MANAGED": None, "EXTERNAL": folder or work_dir(spark, "declared")}
    rows = current_race_results(spark, source_dir).withColumn("created_date", F.current_timestamp())
    for kind, path in tables.items():
        layer.declare(f"declared_{kind}", DECLARED, path)
        layer.append(rows, f"declared_{kind}")
        layer.declare(f"declared_{kind}", DECLARED, path)
    managed, external = (layer.read(f"declared_{kind}").select(F.lit(kind).alias("table_kind"), "*") for kind in tables)
    return managed.union(external)
