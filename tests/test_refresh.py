"""Delivery-by-delivery refreshes compared with a statement of their final state."""

from pyspark.sql import functions as F

from paddock.jobs import refresh
from paddock.plans.presentation import RACE_RESULTS_COLUMNS
from paddock.verify import compare_with_sql


def test_refreshed_race_results(spark, small, odd):
    for folder in (small, odd):
        got = refresh.refresh_race_results(spark, folder)
        assert got.where(F.col("created_date").isNull()).count() == 0
        assert compare_with_sql(got.select(*RACE_RESULTS_COLUMNS), refresh.REFRESHED_RACE_RESULTS_ROWS_SQL,
                                folder) == []


def test_refreshed_calculated_results_keep_first_insert_dates(spark, small):
    got = refresh.refresh_calculated_results(spark, small)
    rows = got.collect()
    assert len({(r.race_id, r.driver_id) for r in rows}) == len(rows)
    assert all(r.created_date is not None for r in rows)
    assert all(r.calculated_points == 11 - r.position for r in rows)
