"""Lap, pit-stop, qualifying and result analyses over the current state of the delivered feeds.

Each job takes a session and the folder of delivered feed tables.  ``*_SQL`` constants state the
same result in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.common import CURRENT_SQL, current_tables
from paddock.operators.current import current_feed
from paddock.plans import laps as L
from paddock.plans import race_analysis as R


def _laps(spark, source_dir):
    return current_feed(spark, source_dir, "lap_times")


def _calendar(spark, source_dir) -> DataFrame:
    raw = current_feed(spark, source_dir, "races", processed=False)
    return raw.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                      F.col("date").alias("race_date"), F.col("circuitId").alias("circuit_id"))


def lap_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.lap_time_stats(_laps(spark, source_dir))


LAP_TIME_STATS_SQL = "WITH " + CURRENT_SQL + """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, count(milliseconds) AS timed_laps,
       min(milliseconds) AS best_ms, avg(milliseconds) AS mean_ms,
       quantile_cont(milliseconds, 0.5) AS median_ms
FROM cur_lap_times GROUP BY raceId, driverId
"""


def lap_time_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.lap_time_outliers(_laps(spark, source_dir))


LAP_TIME_OUTLIERS_SQL = "WITH " + CURRENT_SQL + """,
med AS (SELECT raceId, driverId, quantile_cont(milliseconds, 0.5) AS median_ms
        FROM cur_lap_times GROUP BY raceId, driverId)
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds, m.median_ms
FROM cur_lap_times l JOIN med m USING (raceId, driverId)
WHERE l.milliseconds > 1.5 * m.median_ms
"""


def driver_lap_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.driver_lap_counts(_laps(spark, source_dir))


DRIVER_LAP_COUNTS_SQL = "WITH " + CURRENT_SQL + """
SELECT driverId AS driver_id, count(*) AS laps, count(DISTINCT raceId) AS races,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM cur_lap_times GROUP BY driverId
"""


def lap_position_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.lap_position_chart(_laps(spark, source_dir))


LAP_POSITION_CHART_SQL = "WITH " + CURRENT_SQL + """
SELECT raceId AS race_id, lap,
       list(driverId ORDER BY position ASC NULLS LAST, driverId ASC) AS drivers,
       list(driverId ORDER BY position ASC NULLS LAST, driverId ASC)[1] AS leader
FROM cur_lap_times GROUP BY raceId, lap
"""


def laps_led(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.laps_led(_laps(spark, source_dir))


LAPS_LED_SQL = "WITH " + CURRENT_SQL + """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps_led
FROM cur_lap_times WHERE position = 1 GROUP BY raceId, driverId
"""


def gap_to_leader(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.gap_to_leader(_laps(spark, source_dir))


GAP_TO_LEADER_SQL = "WITH " + CURRENT_SQL + """,
e AS (
  SELECT raceId, driverId, lap,
    CASE WHEN count(CASE WHEN lap >= 1 THEN milliseconds END) OVER w = lap
         THEN CAST(sum(CASE WHEN lap >= 1 THEN milliseconds END) OVER w AS BIGINT) END AS elapsed_ms
  FROM cur_lap_times
  WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT raceId AS race_id, driverId AS driver_id, lap, elapsed_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS gap_ms
FROM e
"""


def overtakes_per_race(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.overtakes_per_race(_laps(spark, source_dir))


OVERTAKES_PER_RACE_SQL = "WITH " + CURRENT_SQL + """,
p AS (
  SELECT raceId, lap, position,
         lag(lap) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS prev_lap,
         lag(position) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS prev_pos
  FROM cur_lap_times)
SELECT raceId AS race_id,
       count(*) FILTER (WHERE prev_lap = lap - 1 AND position < prev_pos) AS gains,
       CAST(coalesce(sum(prev_pos - position) FILTER (WHERE prev_lap = lap - 1 AND position < prev_pos), 0)
            AS BIGINT) AS places_gained
FROM p GROUP BY raceId
"""


def fastest_laps(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.fastest_laps(_laps(spark, source_dir))


FASTEST_LAPS_SQL = "WITH " + CURRENT_SQL + """
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM cur_lap_times
WHERE milliseconds = (SELECT min(milliseconds) FROM cur_lap_times m WHERE m.raceId = cur_lap_times.raceId)
"""


def stints(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.stints(_laps(spark, source_dir), current_feed(spark, source_dir, "pit_stops"))


STINTS_SQL = "WITH " + CURRENT_SQL + """,
s AS (SELECT DISTINCT raceId, driverId, lap FROM cur_pit_stops WHERE lap IS NOT NULL),
n AS (
  SELECT l.raceId, l.driverId, l.lap, l.milliseconds,
         1 + (SELECT count(*) FROM s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap)
           AS stint
  FROM cur_lap_times l)
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INT) AS stint, min(lap) AS first_lap,
       max(lap) AS last_lap, count(*) AS laps, avg(milliseconds) AS mean_ms
FROM n GROUP BY raceId, driverId, stint
"""


def pit_stop_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.pit_stop_summary(current_feed(spark, source_dir, "pit_stops"))


PIT_STOP_SUMMARY_SQL = "WITH " + CURRENT_SQL + """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS shortest_ms,
       max(milliseconds) AS longest_ms
FROM cur_pit_stops GROUP BY raceId, driverId
"""


def sample_lap_times(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                     seed: int = 42) -> DataFrame:
    laps = _laps(spark, source_dir)
    return L.sample_laps(laps, fraction, seed).select("race_id", "driver_id", "lap", "position",
                                                      "milliseconds")


def approx_lap_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.approx_quantiles_by_circuit(_laps(spark, source_dir), _calendar(spark, source_dir))


def qualifying_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.qualifying_times(current_feed(spark, source_dir, "qualifying"))


QUALIFYING_TIMES_SQL = "WITH " + CURRENT_SQL + """,
q AS (
  SELECT qualifyId, raceId, driverId,
    CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\\.[0-9]{3}') THEN
      CAST(split_part(q1, ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(q1, ':', 2), 1, 2) AS BIGINT) * 1000
      + CAST(substr(split_part(q1, ':', 2), 4, 3) AS BIGINT) END AS q1_ms,
    CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\\.[0-9]{3}') THEN
      CAST(split_part(q2, ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(q2, ':', 2), 1, 2) AS BIGINT) * 1000
      + CAST(substr(split_part(q2, ':', 2), 4, 3) AS BIGINT) END AS q2_ms,
    CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\\.[0-9]{3}') THEN
      CAST(split_part(q3, ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(q3, ':', 2), 1, 2) AS BIGINT) * 1000
      + CAST(substr(split_part(q3, ':', 2), 4, 3) AS BIGINT) END AS q3_ms
  FROM cur_qualifying)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, CAST(q1_ms AS INT) AS q1_ms,
       CAST(q2_ms AS INT) AS q2_ms, CAST(q3_ms AS INT) AS q3_ms, CAST(least(q1_ms, q2_ms, q3_ms) AS INT) AS best_ms
FROM q
"""


def pole_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    t = current_tables(spark, source_dir, ["results", "races"])
    return R.pole_conversion(t["results"], t["races"])


POLE_CONVERSION_SQL = "WITH " + CURRENT_SQL + """,
pr AS (SELECT raceId, bool_or(coalesce(grid = 1, false)) AS pole,
              bool_or(coalesce(grid = 1 AND position = 1, false)) AS pole_win
       FROM cur_results GROUP BY raceId)
SELECT r.year AS race_year, count(*) AS pole_races, count(*) FILTER (WHERE pole_win) AS pole_wins,
       count(*) FILTER (WHERE pole_win) / count(*) AS conversion
FROM pr JOIN snap_races r USING (raceId) WHERE pole GROUP BY r.year
"""


def constructor_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    t = current_tables(spark, source_dir, ["results", "races"])
    return R.constructor_reliability(t["results"], t["races"])


CONSTRUCTOR_RELIABILITY_SQL = "WITH " + CURRENT_SQL + """
SELECT r.year AS race_year, c.constructorId AS constructor_id, count(*) AS starts,
       count(c.position) AS classified, 1 - count(c.position) / count(*) AS unclassified_rate
FROM cur_results c JOIN snap_races r USING (raceId)
WHERE c.constructorId IS NOT NULL GROUP BY r.year, c.constructorId
"""


def wins_by_nationality(spark: SparkSession, source_dir: str) -> DataFrame:
    t = current_tables(spark, source_dir, ["results", "races", "drivers"])
    return R.wins_by_nationality(t["results"], t["races"], t["drivers"])


WINS_BY_NATIONALITY_SQL = "WITH " + CURRENT_SQL + """
SELECT CAST(floor(r.year / 10) * 10 AS INT) AS decade, d.nationality, count(*) AS wins
FROM cur_results c JOIN snap_races r USING (raceId) JOIN snap_drivers d ON c.driverId = d.driverId
WHERE c.position = 1 GROUP BY ALL
"""


def position_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.position_changes(current_feed(spark, source_dir, "results"))


POSITION_CHANGES_SQL = "WITH " + CURRENT_SQL + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, grid, position,
       CAST(CASE WHEN position IS NOT NULL AND grid > 0 THEN grid - position END AS INT) AS positions_gained
FROM cur_results
"""


def driver_career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = current_tables(spark, source_dir, ["results", "races", "drivers"])
    return R.driver_career_summary(t["results"], t["races"], t["drivers"])


DRIVER_CAREER_SUMMARY_SQL = "WITH " + CURRENT_SQL + """,
c AS (SELECT c.*, r.year FROM cur_results c JOIN snap_races r USING (raceId) WHERE c.driverId IS NOT NULL)
SELECT c.driverId AS driver_id, any_value(d.name.forename || ' ' || d.name.surname) AS driver_name,
       min(year) AS first_season, max(year) AS last_season, count(DISTINCT raceId) AS starts,
       count(DISTINCT raceId) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position <= 3) AS podiums, count(*) FILTER (WHERE grid = 1) AS poles,
       sum(CAST(points AS DOUBLE)) AS total_points
FROM c LEFT JOIN snap_drivers d ON c.driverId = d.driverId GROUP BY c.driverId
"""


def championship_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.championship_progression(current_feed(spark, source_dir, "results"),
                                      _calendar(spark, source_dir))


CHAMPIONSHIP_PROGRESSION_SQL = "WITH " + CURRENT_SQL + """,
pr AS (SELECT raceId, driverId, sum(CAST(points AS DOUBLE)) AS race_points
       FROM cur_results WHERE driverId IS NOT NULL GROUP BY raceId, driverId)
SELECT pr.raceId AS race_id, pr.driverId AS driver_id, r.year AS race_year, r.date AS race_date,
       race_points,
       sum(race_points) OVER (PARTITION BY r.year, pr.driverId ORDER BY r.date ASC NULLS LAST, r.raceId
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM pr JOIN snap_races r USING (raceId)
"""


def what_if_points_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    t = current_tables(spark, source_dir, ["results", "races"])
    return R.what_if_points_standings(t["results"], t["races"])


WHAT_IF_POINTS_STANDINGS_SQL = "WITH " + CURRENT_SQL + """,
s AS (
  SELECT r.year AS race_year, c.driverId AS driver_id,
         CAST(sum(CASE c.position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12
                  WHEN 5 THEN 10 WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2
                  WHEN 10 THEN 1 ELSE 0 END) AS BIGINT) AS total_points,
         count(*) FILTER (WHERE c.position = 1) AS wins
  FROM cur_results c JOIN snap_races r USING (raceId) WHERE c.driverId IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INT) AS rank
FROM s
"""


def teammate_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    t = current_tables(spark, source_dir, ["results", "races"])
    return R.teammate_head_to_head(t["results"], t["races"])


TEAMMATE_HEAD_TO_HEAD_SQL = "WITH " + CURRENT_SQL + """,
b AS (
  SELECT * FROM (
    SELECT raceId, driverId, constructorId, positionOrder,
           row_number() OVER (PARTITION BY raceId, driverId ORDER BY positionOrder ASC NULLS LAST, resultId) AS rn
    FROM cur_results WHERE driverId IS NOT NULL) WHERE rn = 1 AND constructorId IS NOT NULL),
e AS (SELECT b.*, r.year FROM b JOIN snap_races r USING (raceId))
SELECT x.year AS race_year, x.constructorId AS constructor_id, x.driverId AS driver_a, y.driverId AS driver_b,
       count(*) AS races, count(*) FILTER (WHERE x.positionOrder < y.positionOrder) AS a_ahead,
       count(*) FILTER (WHERE y.positionOrder < x.positionOrder) AS b_ahead
FROM e x JOIN e y ON x.raceId = y.raceId AND x.constructorId = y.constructorId AND x.driverId < y.driverId
GROUP BY ALL
"""


def approx_distinct_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = current_tables(spark, source_dir, ["results", "races"])
    return R.approx_distinct_drivers(t["results"], t["races"])


def championship_clinch(spark: SparkSession, source_dir: str) -> DataFrame:
    from paddock.plans.strategy import championship_clinch as clinch
    return clinch(current_feed(spark, source_dir, "results"), _calendar(spark, source_dir))


def undercut_analysis(spark: SparkSession, source_dir: str, window: int = 3) -> DataFrame:
    from paddock.plans.strategy import undercut_attempts
    return undercut_attempts(_laps(spark, source_dir), current_feed(spark, source_dir, "pit_stops"), window)


def team_pace_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    from paddock.plans.strategy import team_pace_gap as gap
    return gap(_laps(spark, source_dir), current_feed(spark, source_dir, "results"), _calendar(spark, source_dir))


TEAM_PACE_GAP_SQL = "WITH " + CURRENT_SQL + """,
team_of AS (SELECT DISTINCT raceId, driverId, constructorId FROM cur_results
            WHERE driverId IS NOT NULL AND constructorId IS NOT NULL),
timed AS (SELECT * FROM cur_lap_times WHERE milliseconds IS NOT NULL),
fastest AS (SELECT raceId, min(milliseconds) AS fastest FROM timed GROUP BY raceId),
best AS (SELECT t.raceId, o.constructorId, min(t.milliseconds) AS best
         FROM timed t JOIN team_of o USING (raceId, driverId) GROUP BY ALL)
SELECT r.year AS race_year, b.constructorId AS constructor_id, count(*) AS races,
       quantile_cont(b.best / f.fastest - 1, 0.5) AS median_gap
FROM best b JOIN fastest f USING (raceId) JOIN snap_races r USING (raceId) GROUP BY ALL
"""


def lap_time_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    from paddock.plans.strategy import lap_time_consistency as consistency
    return consistency(_laps(spark, source_dir), current_feed(spark, source_dir, "pit_stops"))


LAP_TIME_CONSISTENCY_SQL = "WITH " + CURRENT_SQL + """,
pit AS (SELECT DISTINCT raceId, driverId, lap FROM cur_pit_stops WHERE lap IS NOT NULL),
pit_laps AS (SELECT raceId, driverId, lap FROM pit UNION SELECT raceId, driverId, lap + 1 FROM pit),
green AS (SELECT l.* FROM cur_lap_times l
          WHERE l.milliseconds IS NOT NULL AND l.lap > 1
            AND NOT EXISTS (SELECT 1 FROM pit_laps p WHERE p.raceId = l.raceId AND p.driverId = l.driverId
                            AND p.lap = l.lap))
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS green_laps, stddev_samp(milliseconds) AS stddev_ms,
       quantile_cont(milliseconds, 0.75) - quantile_cont(milliseconds, 0.25) AS iqr_ms
FROM green GROUP BY raceId, driverId
"""


def lap_record_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.lap_record_history(_laps(spark, source_dir), _calendar(spark, source_dir))


LAP_RECORD_HISTORY_SQL = "WITH " + CURRENT_SQL + """,
best AS (SELECT raceId, min(milliseconds) AS record_ms FROM cur_lap_times
         WHERE milliseconds IS NOT NULL GROUP BY raceId),
held AS (SELECT b.raceId, r.circuitId, r.date, b.record_ms,
                min(b.record_ms) OVER (PARTITION BY r.circuitId ORDER BY r.date NULLS LAST, b.raceId
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_ms
         FROM best b JOIN snap_races r USING (raceId) WHERE r.circuitId IS NOT NULL)
SELECT h.raceId AS race_id, h.circuitId AS circuit_id, h.date AS race_date, l.driverId AS driver_id, l.lap,
       h.record_ms, h.previous_ms
FROM held h JOIN cur_lap_times l ON l.raceId = h.raceId AND l.milliseconds = h.record_ms
WHERE h.previous_ms IS NULL OR h.record_ms < h.previous_ms
QUALIFY row_number() OVER (PARTITION BY h.raceId ORDER BY l.driverId, l.lap) = 1
"""


def lap_result_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.lap_result_reconciliation(current_feed(spark, source_dir, "results"), _laps(spark, source_dir))


LAP_RESULT_RECONCILIATION_SQL = "WITH " + CURRENT_SQL + """,
driven AS (SELECT raceId, driverId, count(*) AS lap_rows,
                  CASE WHEN bool_and(milliseconds IS NOT NULL) THEN CAST(sum(milliseconds) AS BIGINT) END AS lap_ms
           FROM cur_lap_times GROUP BY raceId, driverId)
SELECT r.raceId AS race_id, r.driverId AS driver_id, r.resultId AS result_id, r.laps AS result_laps,
       coalesce(d.lap_rows, 0) AS lap_rows, CAST(r.milliseconds AS BIGINT) AS result_ms, d.lap_ms
FROM cur_results r LEFT JOIN driven d USING (raceId, driverId)
WHERE r.raceId IN (SELECT raceId FROM driven)
  AND (r.laps IS DISTINCT FROM coalesce(d.lap_rows, 0) OR r.milliseconds <> d.lap_ms)
UNION ALL
SELECT d.raceId, d.driverId, NULL, NULL, d.lap_rows, NULL, d.lap_ms
FROM driven d ANTI JOIN cur_results r USING (raceId, driverId)
"""
