"""Standings and dominance on a small invented season set covering full ties, ties broken by
wins, half points, team changes, a non-finisher and the boundary between places 10 and 11."""

from pyspark.sql import functions as F

from paddock.plans import presentation as P

ROWS = [
    (1, 2020, "Ana", "Red", 1, 25.0, "2021-03-21"),
    (1, 2020, "Bo", "Blue", 2, 18.0, "2021-03-21"),
    (1, 2020, "Cy", "Red", 3, 15.0, "2021-03-21"),
    (1, 2020, "Di", "Blue", None, 0.0, "2021-03-21"),
    (2, 2020, "Bo", "Blue", 1, 25.0, "2021-03-21"),
    (2, 2020, "Ana", "Red", 2, 18.0, "2021-03-21"),
    (2, 2020, "Cy", "Blue", 10, 0.5, "2021-03-21"),
    (2, 2020, "Di", "Red", 11, 0.0, "2021-03-21"),
    (3, 2021, "Di", "Red", 1, 25.0, "2021-03-28"),
    (3, 2021, "Cy", "Blue", 2, 18.0, "2021-03-28"),
    (4, 2021, "Cy", "Blue", 6, 7.0, "2021-04-18"),
]


def race_rows(spark):
    df = spark.createDataFrame(ROWS, "race_id long, race_year int, driver_name string, team string, "
                                     "position int, points float, file_date string")
    return df.withColumn("driver_nationality", F.lit("X"))


def as_dict(df, keys, values):
    return {tuple(r[k] for k in keys): tuple(r[v] for v in values) for r in df.collect()}


def test_driver_standings(spark):
    got = as_dict(P.driver_standings(race_rows(spark)), ["race_year", "driver_name"], ["total_points", "wins", "rank"])
    assert got[(2020, "Ana")] == (43.0, 1, 1)
    assert got[(2020, "Bo")] == (43.0, 1, 1)
    assert got[(2020, "Cy")] == (15.5, 0, 3)
    assert got[(2020, "Di")] == (0.0, 0, 4)
    assert got[(2021, "Di")] == (25.0, 1, 1)
    assert got[(2021, "Cy")] == (25.0, 0, 2)


def test_driver_team_standings(spark):
    got = as_dict(P.driver_team_standings(race_rows(spark)).where("race_year = 2020"),
                  ["driver_name", "team"], ["total_points", "wins", "rank"])
    assert got == {("Ana", "Red"): (43.0, 1, 1), ("Bo", "Blue"): (43.0, 1, 1), ("Cy", "Red"): (15.0, 0, 3),
                   ("Cy", "Blue"): (0.5, 0, 4), ("Di", "Blue"): (0.0, 0, 5), ("Di", "Red"): (0.0, 0, 5)}


def test_constructor_standings(spark):
    got = as_dict(P.constructor_standings(race_rows(spark)), ["race_year", "team"], ["total_points", "wins", "rank"])
    assert got == {(2020, "Red"): (58.0, 1, 1), (2020, "Blue"): (43.5, 1, 2),
                   (2021, "Red"): (25.0, 1, 1), (2021, "Blue"): (25.0, 0, 2)}


def calc_rows(spark):
    rows = race_rows(spark).where(F.col("position") <= 10)
    return rows.select("race_year", F.col("team").alias("team_name"), "driver_name", "position", "points",
                       (11 - F.col("position")).alias("calculated_points"))


def test_dominant_drivers(spark):
    got = as_dict(P.dominant_drivers(calc_rows(spark), min_races=2), ["driver_name"],
                  ["total_races", "total_points", "avg_points"])
    assert got == {("Cy",): (4, 23, 5.75), ("Ana",): (2, 19, 9.5), ("Bo",): (2, 19, 9.5)}


def test_dominant_teams(spark):
    got = as_dict(P.dominant_teams(calc_rows(spark), 2011, 2020, min_races=1), ["team_name"],
                  ["total_races", "total_points", "avg_points"])
    assert got[("Red",)][:2] == (3, 27) and abs(got[("Red",)][2] - 9.0) < 1e-12
    assert got[("Blue",)][:2] == (3, 20) and abs(got[("Blue",)][2] - 20 / 3) < 1e-12


def test_season_champions_keeps_tied_leaders(spark):
    champs = P.season_champions(P.driver_standings(race_rows(spark))).where("race_year = 2020")
    assert sorted(r.driver_name for r in champs.collect()) == ["Ana", "Bo"]
