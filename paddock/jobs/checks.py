"""Data-check and change-detection jobs over the delivered feeds.

Each job takes a session and the folder of delivered feed tables.  ``*_SQL`` constants state the
same result in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.common import CURRENT_SQL, current_tables
from paddock.operators.current import current_feed
from paddock.plans import checks as C
from paddock.sources.feeds import DIMENSIONS, FEEDS, LOAD_ORDER
from paddock.sources.landing import read_feed


def rows_per_race(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.rows_per_key(current_feed(spark, source_dir, "results"), "race_id", "result_rows")


ROWS_PER_RACE_SQL = "WITH " + CURRENT_SQL + """
SELECT raceId AS race_id, count(*) AS result_rows FROM cur_results GROUP BY raceId ORDER BY result_rows DESC
"""


def duplicate_result_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    dup = C.duplicate_keys(current_feed(spark, source_dir, "results"), ["race_id", "driver_id"])
    return dup.orderBy(F.col("race_id").asc(), F.col("rows").desc())


DUPLICATE_RESULT_KEYS_SQL = "WITH " + CURRENT_SQL + """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS rows FROM cur_results
GROUP BY raceId, driverId HAVING count(*) > 1 ORDER BY race_id, rows DESC
"""


def dedupe_results(spark: SparkSession, source_dir: str) -> DataFrame:
    res = current_feed(spark, source_dir, "results")
    kept = C.deduplicate(res, ["race_id", "driver_id"], F.col("result_id").asc())
    return kept.select("result_id", "race_id", "driver_id", "position", "points", "file_date")


DEDUPE_RESULTS_SQL = "WITH " + CURRENT_SQL + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points, file_date
FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) AS k FROM cur_results)
WHERE k = 1
"""


def describe_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.describe(current_feed(spark, source_dir, "results"))


DESCRIBE_RESULTS_SQL = "WITH " + CURRENT_SQL + """
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({raw}) AS n, avg(CAST({raw} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({raw} AS DOUBLE)) AS stddev, min(CAST({raw} AS DOUBLE)) AS min, "
    f"max(CAST({raw} AS DOUBLE)) AS max FROM cur_results"
    for c, raw in (("grid", "grid"), ("position", "position"), ("points", "points"), ("laps", "laps"),
                   ("milliseconds", "milliseconds")))


def top_results(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    res = current_feed(spark, source_dir, "results")
    return C.top_rows(res, k, [F.col("points").desc_nulls_last(), F.col("result_id").asc()]).select(
        "result_id", "race_id", "driver_id", "points")


TOP_RESULTS_SQL = "WITH " + CURRENT_SQL + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, points FROM cur_results
ORDER BY points DESC NULLS LAST, resultId ASC LIMIT 20
"""


def orphan_results(spark: SparkSession, source_dir: str) -> DataFrame:
    t = current_tables(spark, source_dir, ["results", "races", "drivers", "constructors"])
    return C.orphan_results(t["results"], t["races"], t["drivers"], t["constructors"])


ORPHAN_RESULTS_SQL = "WITH " + CURRENT_SQL + """,
f AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
    raceId IS NULL OR raceId NOT IN (SELECT raceId FROM snap_races WHERE raceId IS NOT NULL) AS missing_race,
    driverId IS NULL OR driverId NOT IN (SELECT driverId FROM snap_drivers WHERE driverId IS NOT NULL)
      AS missing_driver,
    constructorId IS NULL
      OR constructorId NOT IN (SELECT constructorId FROM snap_constructors WHERE constructorId IS NOT NULL)
      AS missing_constructor
  FROM cur_results)
SELECT * FROM f WHERE missing_race OR missing_driver OR missing_constructor
"""


def affected_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.affected_seasons(read_feed(spark, source_dir, "results"), read_feed(spark, source_dir, "races"))


AFFECTED_SEASONS_SQL = """
SELECT DISTINCT r.file_date, ra.year AS race_year
FROM results r JOIN races ra ON r.raceId = ra.raceId AND r.file_date = ra.file_date
"""


def late_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    races = current_feed(spark, source_dir, "races", processed=False)
    return C.late_corrections(read_feed(spark, source_dir, "results"), races)


_RESULT_COLUMNS = [f.name for f in FEEDS["results"].schema.fields]

LATE_CORRECTIONS_SQL = """
WITH snap_races AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
d AS (SELECT DISTINCT * FROM results),
l AS (
  SELECT d.*, """ + ", ".join(
    f"lag({c}) OVER w AS p_{c}" for c in _RESULT_COLUMNS) + """,
    lag(file_date) OVER w AS p_file_date
  FROM d WINDOW w AS (PARTITION BY resultId, raceId ORDER BY file_date)),
c AS (
  SELECT resultId, raceId, file_date, list_sort(list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in _RESULT_COLUMNS) + """], lambda x: x IS NOT NULL))
    AS changed
  FROM l WHERE p_file_date IS NOT NULL)
SELECT c.resultId AS result_id, c.raceId AS race_id, c.file_date, r.year AS race_year, c.changed
FROM c LEFT JOIN snap_races r ON c.raceId = r.raceId WHERE len(c.changed) > 0
"""


def dimension_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for name in DIMENSIONS:
        part = C.dimension_changes(read_feed(spark, source_dir, name), FEEDS[name].keys[0], name)
        out = part if out is None else out.unionByName(part)
    return out


def driver_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.driver_history(read_feed(spark, source_dir, "drivers"))


def validate_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.validate_deliveries({n: read_feed(spark, source_dir, n) for n in LOAD_ORDER})


def _validate_sql(name: str) -> str:
    keys = FEEDS[name].keys
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{name}' AS feed, t.file_date, t.rows, t.null_keys, t.rows - d.distinct_rows AS repeated_rows,
       coalesce(k.repeated_keys, 0) AS repeated_keys
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE {null_key}) AS null_keys
      FROM {name} GROUP BY file_date) t
JOIN (SELECT file_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {name}) GROUP BY file_date) d
  USING (file_date)
LEFT JOIN (SELECT file_date, count(*) AS repeated_keys FROM (
             SELECT file_date, {key_list} FROM (SELECT DISTINCT * FROM {name}) WHERE NOT ({null_key})
             GROUP BY file_date, {key_list} HAVING count(*) > 1) GROUP BY file_date) k USING (file_date)"""


VALIDATE_DELIVERY_SQL = "\nUNION ALL\n".join(_validate_sql(n) for n in LOAD_ORDER)


def _dimension_changes_sql(name: str) -> str:
    key = FEEDS[name].keys[0]
    same = " AND ".join(f"c.{col} IS NOT DISTINCT FROM p.{col}" for col in FEEDS[name].columns)
    return f"""
SELECT '{name}' AS table_name, file_date, id, change FROM (
  WITH s AS (SELECT DISTINCT * FROM {name} WHERE {key} IS NOT NULL),
  d AS (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev FROM (SELECT DISTINCT file_date FROM s)),
  cur AS (SELECT s.*, d.prev FROM s JOIN d USING (file_date) WHERE d.prev IS NOT NULL)
  SELECT c.file_date, c.{key} AS id, 'added' AS change FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM s p WHERE p.file_date = c.prev AND p.{key} = c.{key})
  UNION ALL
  SELECT d.file_date, p.{key}, 'removed' FROM s p JOIN d ON p.file_date = d.prev
  WHERE NOT EXISTS (SELECT 1 FROM s c WHERE c.file_date = d.file_date AND c.{key} = p.{key})
  UNION ALL
  SELECT c.file_date, c.{key}, 'changed' FROM cur c JOIN s p ON p.file_date = c.prev AND p.{key} = c.{key}
  WHERE NOT ({same}))"""


DIMENSION_CHANGES_SQL = "\nUNION ALL\n".join(_dimension_changes_sql(n) for n in DIMENSIONS)


_DRIVER_VALUES = [c for c in FEEDS["drivers"].columns if c != "driverId"]

DRIVER_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM drivers WHERE driverId IS NOT NULL),
dates AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS idx FROM (SELECT DISTINCT file_date FROM s)),
x AS (SELECT s.*, dates.idx FROM s JOIN dates USING (file_date)),
y AS (
  SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1 OR NOT (""" + " AND ".join(
    f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in _DRIVER_VALUES) + """) THEN 1 ELSE 0 END AS start
  FROM x WINDOW w AS (PARTITION BY driverId ORDER BY idx)),
z AS (SELECT *, sum(start) OVER (PARTITION BY driverId ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM y),
v AS (SELECT driverId, run, min(idx) AS first_idx, max(idx) AS last_idx, min(file_date) AS valid_from
      FROM z GROUP BY driverId, run)
SELECT v.driverId AS driver_id, z.name.forename AS forename, z.name.surname AS surname, z.nationality, z.number,
       z.dob, v.valid_from, n.file_date AS valid_to, n.file_date IS NULL AS is_current
FROM v JOIN z ON z.driverId = v.driverId AND z.idx = v.first_idx
LEFT JOIN dates n ON n.idx = v.last_idx + 1
"""
