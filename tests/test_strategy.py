"""Championship clinch against a brute-force season replay; undercuts on a made-up race."""

import pandas as pd

from paddock.jobs import analysis
from paddock.operators.current import current_feed
from paddock.plans.strategy import championship_clinch, undercut_attempts


def brute_force_clinch(results: pd.DataFrame, races: pd.DataFrame) -> dict:
    out = {}
    entries = results[results.driver_id.notna()].merge(races, on="race_id")
    for year, season in entries.groupby("race_year"):
        cal = races[races.race_year == year].copy()
        cal["date_key"] = cal.race_date.isna()
        cal = cal.sort_values(["date_key", "race_date", "race_id"], na_position="last")
        order = list(cal.race_id)
        season = season.assign(pts=season.points.fillna(0).astype(float))
        totals = season.groupby("driver_id").agg(total=("pts", "sum"), wins=("position", lambda p: (p == 1).sum()))
        best = totals.sort_values(["total", "wins"], ascending=False)
        top = best.iloc[0]
        if len(best) > 1 and best.iloc[1].total == top.total and best.iloc[1].wins == top.wins:
            continue
        champ = best.index[0]
        award, run = season.pts.max(), set(season.race_id)
        cum = {d: 0.0 for d in totals.index}
        for k, race in enumerate(order):
            for d, p in season[season.race_id == race].groupby("driver_id").pts.sum().items():
                cum[d] += p
            remaining = award * len(order[k + 1:])
            rival = max([v for d, v in cum.items() if d != champ], default=0.0)
            if race in run and (k == len(order) - 1 or cum[champ] > rival + remaining):
                out[year] = (champ, race, cum[champ] - rival)
                break
    return out


def test_championship_clinch_matches_replay(spark, small):
    got = {r.race_year: (r.driver_id, r.race_id, r.lead) for r in analysis.championship_clinch(spark, small).collect()}
    res = current_feed(spark, small, "results").toPandas()
    cal = analysis._calendar(spark, small).toPandas()
    assert got == brute_force_clinch(res, cal)


def test_undercut_on_made_up_race(spark):
    # Made-up race: car 2 runs behind car 1, stops on lap 3; car 1 stops on lap 4.
    laps = spark.createDataFrame(
        [(1, 1, 1, 1), (1, 2, 1, 2), (1, 1, 2, 1), (1, 2, 2, 2), (1, 1, 3, 1), (1, 2, 3, 2),
         (1, 1, 4, 2), (1, 2, 4, 1), (1, 1, 5, 2), (1, 2, 5, 1)],
        "race_id long, driver_id long, lap int, position int")
    stops = spark.createDataFrame([(1, 2, 3), (1, 1, 4)], "race_id long, driver_id long, lap int")
    got = [r.asDict() for r in undercut_attempts(laps, stops).collect()]
    assert len(got) == 1
    row = got[0]
    assert (row["driver_id"], row["rival_id"], row["stop_lap"], row["rival_lap"], row["gained"]) == (2, 1, 3, 4, True)


def test_clinch_of_hand_written_seasons(spark):
    """One season with races to come, one decided on wins after the last race, one decided early."""
    races = spark.createDataFrame([(y * 10 + k, y, f"{y}-05-0{k}") for y in (2001, 2002, 2003) for k in (1, 2, 3)],
                                  "race_id long, race_year int, race_date string")
    results = spark.createDataFrame(
        [(20011, 1, 10.0, 1), (20011, 2, 6.0, 2), (20012, 1, 10.0, 1), (20012, 2, 6.0, 2),
         (20021, 1, 10.0, 1), (20021, 2, 5.0, 2), (20022, 2, 5.0, 2), (20022, 3, 10.0, 1), (20023, 2, 0.0, 4),
         (20023, 3, 0.0, 5), (20023, 1, 0.0, 6), (20022, 1, 1.0, 3), (20021, 3, 1.0, 3), (20023, 4, 10.0, 1), (20023, 1, 0.0, 1),
         (20031, 1, 10.0, 1), (20031, 2, 1.0, 2), (20032, 1, 10.0, 1), (20032, 2, 1.0, 2), (20033, 2, 10.0, 1)],
        "race_id long, driver_id long, points double, position int")
    got = {r.race_year: (r.driver_id, r.race_id, r.lead) for r in championship_clinch(results, races).collect()}
    assert got == {2002: (1, 20023, 0.0), 2003: (1, 20032, 18.0)}


def test_undercut_counts_a_late_reply(spark):
    # Made-up race: car 2 stops on lap 2, car 1 only five laps later.
    laps = spark.createDataFrame([(1, d, lap, p) for lap in range(1, 9) for d, p in ((1, 1 if lap < 8 else 2), (2, 2 if lap < 8 else 1))],
                                 "race_id long, driver_id long, lap int, position int")
    stops = spark.createDataFrame([(1, 2, 2), (1, 1, 7)], "race_id long, driver_id long, lap int")
    assert [(r.driver_id, r.rival_lap, r.gained) for r in undercut_attempts(laps, stops).collect()] == [(2, 7, True)]
    assert undercut_attempts(laps, stops, window=3).count() == 0
