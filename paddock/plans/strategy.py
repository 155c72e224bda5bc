"""Championship and race-strategy analyses: title clinch, undercuts, team pace and lap consistency.

Everything is built from windows over a season's calendar or a race's laps and from equi-joins on
(race, lap, position); no job pairs every driver with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def championship_clinch(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, the first race after which the eventual champion could no longer be caught.

    The champion is the driver with most points (then wins) after the season.  After race k the
    title is safe when the champion's points exceed every rival's points plus, for each remaining race of
    the calendar, run or not, the most points that any result of the season earned.  After the last race
    the order of the standings decides, so a title won on wins has a row too.  A rival's running total only
    grows, so the best rival total after race k is a running maximum over the season's races.
    A season whose top two finish level on points and wins has no clinch row.
    """
    cal = (races.select("race_id", "race_year", "race_date")
           .withColumn("seq", F.dense_rank().over(
               Window.partitionBy("race_year").orderBy(F.col("race_date").asc_nulls_last(), "race_id"))))
    entries = results.where(F.col("driver_id").isNotNull()).join(cal, "race_id")
    per_race = (entries.groupBy("race_year", "seq", "race_id", "driver_id")
                .agg(F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("pts"),
                     F.count_if(F.col("position") == 1).alias("won")))
    season_drv = Window.partitionBy("race_year", "driver_id").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = per_race.withColumn("cum", F.sum("pts").over(season_drv))
    totals = per_race.groupBy("race_year", "driver_id").agg(F.sum("pts").alias("total"), F.sum("won").alias("wins"))
    order = Window.partitionBy("race_year").orderBy(F.col("total").desc(), F.col("wins").desc())
    ranked = totals.withColumn("r", F.rank().over(order))
    champions = ranked.where("r = 1").groupBy("race_year").agg(
        F.count(F.lit(1)).alias("leaders"), F.min("driver_id").alias("champion"),
        F.max("total").alias("champion_points"))
    champions = champions.where("leaders = 1").drop("leaders")
    awarded = (entries.groupBy("race_year", "seq")
               .agg(F.max(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("max_award")))
    marked = running.join(champions, "race_year")
    per_seq = (marked.groupBy("race_year", "seq")
               .agg(F.max(F.when(F.col("driver_id") == F.col("champion"), F.col("cum"))).alias("champ_cum"),
                    F.max(F.when(F.col("driver_id") != F.col("champion"), F.col("cum"))).alias("rival_cum")))
    season = Window.partitionBy("race_year").orderBy("seq")
    upto = season.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = season.rowsBetween(1, Window.unboundedFollowing)
    timeline = (cal.select("race_year", "seq", "race_id").distinct()
                .join(per_seq, ["race_year", "seq"], "left")
                .join(awarded, ["race_year", "seq"], "left")
                .withColumn("champ_points", F.coalesce(F.max("champ_cum").over(upto), F.lit(0.0)))
                .withColumn("best_rival", F.coalesce(F.max("rival_cum").over(upto), F.lit(0.0)))
                .withColumn("races_left", F.count(F.lit(1)).over(after))
                .withColumn("still_available", F.col("races_left") * F.max("max_award").over(Window.partitionBy("race_year")))
                .where(F.col("max_award").isNotNull() & ((F.col("races_left") == 0) |
                                                         (F.col("champ_points") > F.col("best_rival") + F.col("still_available")))))
    first = timeline.groupBy("race_year").agg(F.min("seq").alias("seq"))
    clinched = timeline.join(first, ["race_year", "seq"]).join(champions, "race_year")
    return clinched.select("race_year", F.col("champion").alias("driver_id"), "race_id",
                           F.col("seq").cast("int").alias("round_in_season"),
                           F.col("races_left").cast("int").alias("races_remaining"),
                           (F.col("champ_points") - F.col("best_rival")).alias("lead"), "champion_points")


def undercut_attempts(laps: DataFrame, pit_stops: DataFrame, window: int | None = None) -> DataFrame:
    """Stops made by a car running directly behind another, which stopped later, within ``window``
    laps if that is given; gained when the early stopper ran ahead once both had stopped."""
    stops = pit_stops.where(F.col("lap").isNotNull()).select("race_id", "driver_id", "lap").distinct()
    pos = laps.select("race_id", "driver_id", "lap", "position").where(F.col("position").isNotNull())
    before = pos.select("race_id", "driver_id", (F.col("lap") + 1).alias("lap"), F.col("position").alias("pos_before"))
    early = stops.join(before, ["race_id", "driver_id", "lap"])
    ahead = pos.select("race_id", F.col("driver_id").alias("rival_id"), (F.col("lap") + 1).alias("lap"),
                       (F.col("position") + 1).alias("pos_before"))
    pairs = early.join(ahead, ["race_id", "lap", "pos_before"]).where(F.col("driver_id") != F.col("rival_id"))
    rival_stops = stops.select("race_id", F.col("driver_id").alias("rival_id"), F.col("lap").alias("rival_lap"))
    matched = (pairs.join(rival_stops, ["race_id", "rival_id"])
               .where(F.col("rival_lap") > F.col("lap")))
    if window is not None:
        matched = matched.where(F.col("rival_lap") <= F.col("lap") + window)
    first_reply = Window.partitionBy("race_id", "driver_id", "lap", "rival_id").orderBy("rival_lap")
    matched = matched.withColumn("_k", F.row_number().over(first_reply)).where("_k = 1").drop("_k")
    me_after = pos.select("race_id", "driver_id", (F.col("lap") - 1).alias("rival_lap"), F.col("position").alias("pos_after"))
    rival_after = pos.select("race_id", F.col("driver_id").alias("rival_id"), (F.col("lap") - 1).alias("rival_lap"),
                             F.col("position").alias("rival_pos_after"))
    judged = matched.join(me_after, ["race_id", "driver_id", "rival_lap"]).join(
        rival_after, ["race_id", "rival_id", "rival_lap"])
    return judged.select("race_id", "driver_id", "rival_id", F.col("lap").alias("stop_lap"), "rival_lap",
                         "pos_before", "pos_after", "rival_pos_after",
                         (F.col("pos_after") < F.col("rival_pos_after")).alias("gained"))


def team_pace_gap(laps: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team: the median over races of the team's best lap relative to the race's
    fastest lap (0.01 = one per cent slower)."""
    team_of = (results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
               .select("race_id", "driver_id", "constructor_id").distinct())
    timed = laps.where(F.col("milliseconds").isNotNull())
    # All that follows needs each driver's best lap alone, so the laps are read and moved once.
    driver_best = (timed.groupBy("race_id", "driver_id").agg(F.min("milliseconds").alias("best"))
                   .withColumn("fastest", F.min("best").over(Window.partitionBy("race_id"))))
    team_best = (driver_best.join(team_of, ["race_id", "driver_id"])
                 .groupBy("race_id", "constructor_id").agg(F.min("best").alias("best"), F.min("fastest").alias("fastest")))
    gaps = (team_best.join(races.select("race_id", "race_year"), "race_id")
            .withColumn("gap", F.try_divide("best", "fastest") - 1))
    return (gaps.groupBy("race_year", "constructor_id")
            .agg(F.count(F.lit(1)).alias("races"), F.median("gap").alias("median_gap")))


def lap_time_consistency(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: spread of green-flag laps (not lap 1, not a pit in-lap or out-lap)."""
    pit = pit_stops.where(F.col("lap").isNotNull()).select("race_id", "driver_id", "lap").distinct()
    pit_laps = pit.unionByName(pit.withColumn("lap", F.col("lap") + 1)).distinct().withColumn("pit", F.lit(True))
    green = (laps.where(F.col("milliseconds").isNotNull() & (F.col("lap") > 1))
             .join(pit_laps, ["race_id", "driver_id", "lap"], "left").where(F.col("pit").isNull()))
    return (green.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("green_laps"),
                 F.stddev_samp("milliseconds").alias("stddev_ms"),
                 (F.percentile("milliseconds", 0.75) - F.percentile("milliseconds", 0.25)).alias("iqr_ms")))
