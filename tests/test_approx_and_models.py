"""Approximate and learned queries against exact counts and held-out accuracy."""

import datetime
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.jobs import analysis
from paddock.operators.current import current_feed


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_drivers_within_five_percent(spark, medium):
    got = {r.race_year: r.drivers_estimate for r in analysis.approx_distinct_drivers(spark, medium).collect()}
    res = current_feed(spark, medium, "results").join(analysis._calendar(spark, medium), "race_id")
    exact = {r.race_year: r.n for r in res.groupBy("race_year").agg(F.count_distinct("driver_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_approx_quantiles_are_actual_laps_near_the_exact_rank(spark, medium):
    got = analysis.approx_lap_time_quantiles(spark, medium).toPandas().set_index("circuit_id")
    laps = (current_feed(spark, medium, "lap_times").where(F.col("milliseconds").isNotNull())
            .join(analysis._calendar(spark, medium), "race_id").select("circuit_id", "milliseconds").toPandas())
    for circuit, g in laps.groupby("circuit_id"):
        times = np.sort(g.milliseconds.values)
        n = len(times)
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            value = got.loc[circuit, col]
            assert value in set(times)
            lo, hi = np.searchsorted(times, value, "left"), np.searchsorted(times, value, "right")
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_unbiased(spark, medium):
    a = analysis.sample_lap_times(spark, medium)
    b = analysis.sample_lap_times(spark, medium)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    laps = current_feed(spark, medium, "lap_times")
    n = laps.count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
    hot = laps.groupBy("driver_id").count().orderBy(F.desc("count")).first().driver_id
    share_all = laps.where(F.col("driver_id") == hot).count() / n
    share_sample = a.where(F.col("driver_id") == hot).count() / k
    assert abs(share_all - share_sample) <= 0.02
