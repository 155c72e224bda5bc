"""Presentation tables: wide race results, season standings and era-neutral dominance rankings.

Inputs are processed tables (snake-case columns).  Every function returns a lazy DataFrame; the
caller decides where it is written.  Joins are inner equi-joins without hints: the dimensions are
small and Spark broadcasts them under its size threshold (checked at run time with adaptive
execution) and falls back to a shuffle join beyond it.  Ranking happens after aggregation, so each
window holds one row per driver or team of a season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import position_score

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points",
    "position", "file_date",
]


def races_with_circuits(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each race with its circuit's location and country; races at unknown circuits drop out."""
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"), "country")
    return (races.join(c, "circuit_id", "inner")
            .select("race_id", "race_year", F.col("name").alias("race_name"),
                    F.col("race_timestamp").alias("race_date"), "circuit_location", "country"))


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, file_date: str | None = None,
                 created_at: Column | None = None, keep_columns=()) -> DataFrame:
    """One wide row per result: race, circuit, driver and team attached by inner joins.

    With ``file_date`` only results last written by that delivery are kept.  ``created_at`` is
    the audit time (the query's current time unless given).
    """
    res = results
    if file_date is not None:
        res = res.where(F.col("file_date") == F.lit(file_date))
    res = res.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                     F.col("time").alias("race_time"), "points", "position", "file_date", *keep_columns)
    rc = races_with_circuits(races, circuits).drop("country")
    d = drivers.select("driver_id", F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"))
    t = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (res.join(rc, "race_id", "inner")
              .join(d, "driver_id", "inner")
              .join(t, "constructor_id", "inner"))
    created = created_at if created_at is not None else F.current_timestamp()
    return joined.select(*RACE_RESULTS_COLUMNS, created.alias("created_date"), *keep_columns)


def _season_rank() -> Column:
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc(), F.col("wins").desc())
    return F.rank().over(w)


def standings(race_results_df: DataFrame, keys) -> DataFrame:
    """Points, wins and rank per season and ``keys``; full ties share a rank and leave a gap."""
    agg = (race_results_df.groupBy("race_year", *keys)
           .agg(F.sum(F.col("points").cast("double")).alias("total_points"),
                F.count_if(F.col("position") == 1).alias("wins")))
    return agg.withColumn("rank", _season_rank())


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, ["driver_name", "driver_nationality"])


def driver_team_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, ["driver_name", "driver_nationality", "team"])


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, ["team"])


def season_champions(driver_standings_df: DataFrame) -> DataFrame:
    """Rank-1 rows of the driver standings, every tied leader included."""
    return (driver_standings_df.where(F.col("rank") == 1)
            .select("race_year", "driver_name", "driver_nationality", "total_points", "wins"))


def calculated_results(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                       races: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Top-ten finishes scored ``11 - position`` whatever was awarded.

    Circuits are not joined, so races at unknown circuits stay.  With ``keep_ids`` the race and
    driver ids and the result id are kept for merging.
    """
    res = results.where(F.col("position") <= 10)
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    t = constructors.select("constructor_id", F.col("name").alias("team_name"))
    r = races.select("race_id", "race_year")
    joined = res.join(d, "driver_id").join(t, "constructor_id").join(r, "race_id")
    cols = ["race_year", "team_name", "driver_name", "position", "points",
            position_score(F.col("position")).cast("int").alias("calculated_points")]
    if keep_ids:
        cols = ["race_id", "driver_id", "result_id"] + cols
    return joined.select(*cols)


def _dominance(calc: DataFrame, key: str, min_races: int) -> DataFrame:
    return (calc.groupBy(key)
            .agg(F.count(F.lit(1)).alias("total_races"),
                 F.sum("calculated_points").cast("bigint").alias("total_points"))
            .where(F.col("total_races") >= min_races)
            .withColumn("avg_points", F.col("total_points") / F.col("total_races"))
            .orderBy(F.col("total_points").desc()))


def dominant_drivers(calc: DataFrame, min_races: int = 50) -> DataFrame:
    """Drivers with at least ``min_races`` top-ten finishes, by total era-neutral points."""
    return _dominance(calc, "driver_name", min_races)


def dominant_teams(calc: DataFrame, lo: int = 2011, hi: int = 2020, min_races: int = 100) -> DataFrame:
    """Teams within seasons ``lo``..``hi`` (inclusive), by total era-neutral points."""
    return _dominance(calc.where(F.col("race_year").between(lo, hi)), "team_name", min_races)


def season_race_counts(race_results_df: DataFrame) -> DataFrame:
    return (race_results_df.groupBy("race_year")
            .agg(F.count(F.lit(1)).alias("result_rows"),
                 F.count_distinct("race_id").alias("races")))


def driver_season_summary(race_results_df: DataFrame) -> DataFrame:
    """Points and distinct races per season and driver (a shared car counts once)."""
    return (race_results_df.groupBy("race_year", "driver_name")
            .agg(F.sum(F.col("points").cast("double")).alias("total_points"),
                 F.count_distinct("race_id").alias("number_of_races")))


def driver_summary(race_results_df: DataFrame, year, driver_name) -> DataFrame:
    """One summary row for one driver in one season; ``year``/``driver_name`` may be Columns."""
    rows = race_results_df.where((F.col("race_year") == year) & (F.col("driver_name") == driver_name))
    return rows.agg(F.sum(F.col("points").cast("double")).alias("total_points"),
                    F.count_distinct("race_id").alias("number_of_races"))


def results_in_year_ranges(race_results_df: DataFrame, ranges=((2011, 2015), (2019, 2020))) -> DataFrame:
    cond = None
    for lo, hi in ranges:
        c = F.col("race_year").between(lo, hi)
        cond = c if cond is None else (cond | c)
    return race_results_df.where(cond).select("race_id", "race_year", "driver_name", "points", "position")


def race_classification(race_results_df: DataFrame, year, race_name) -> DataFrame:
    """One race's presentation rows, highest points first."""
    return (race_results_df
            .where((F.col("race_year") == year) & (F.col("race_name") == race_name))
            .select(*RACE_RESULTS_COLUMNS)
            .orderBy(F.col("points").desc()))


def season_points_rank(race_results: DataFrame) -> DataFrame:
    """Per season and driver name: total points and rank on them; equal totals share a rank, NULL is last."""
    totals = race_results.groupBy("race_year", "driver_name").agg(F.sum(F.col("points").cast("double")).alias("total_points"))
    order = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last())
    return totals.withColumn("rank", F.rank().over(order))
