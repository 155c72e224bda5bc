"""Deliveries taken back and columns added leave every other value as it was."""

import pytest

from paddock.jobs import corrections
from paddock.jobs.ingest import fresh_layer, load_feed, stored_table
from paddock.sources.landing import delivery_dates
from paddock.verify import compare_with_sql

FEEDS = ("drivers", "results")


def rows(layer, name):
    return sorted(map(repr, stored_table(layer, name).drop("ingestion_date").collect()))


@pytest.mark.parametrize("left_out", [[1], [3], [1, 3], [0, 1, 2]])
def test_withdrawn_deliveries_never_came(spark, small, left_out):
    dates, layer, expected = delivery_dates(spark, small, ["results"]), fresh_layer(spark), fresh_layer(spark)
    for k, d in enumerate(dates):
        for name in FEEDS:
            load_feed(spark, small, layer, name, d)
            if k not in left_out:
                load_feed(spark, small, expected, name, d)
    for _ in range(2):  # taking them back again changes nothing
        corrections.withdraw(spark, small, layer, [dates[k] for k in left_out] + ["1999-01-01"])
        assert all(rows(layer, name) == rows(expected, name) for name in FEEDS)
        assert layer.row_count("results") == layer.read("results").count()


def test_the_only_delivery_is_withdrawn(spark, small):
    layer, first = fresh_layer(spark), delivery_dates(spark, small, ["results"])[0]
    for name in FEEDS:
        load_feed(spark, small, layer, name, first)
    corrections.withdraw(spark, small, layer, [first])
    assert not layer.exists("drivers") and layer.read("results").count() == 0


def test_status_is_added_in_place(spark, small):
    layer, (first, *_, last) = fresh_layer(spark), delivery_dates(spark, small, ["results"])
    load_feed(spark, small, layer, "results", first)
    before = sorted(map(repr, stored_table(layer, "results").collect()))
    for _ in range(2):
        corrections.add_status(spark, small, layer)
        assert sorted(map(repr, stored_table(layer, "results").collect())) == before  # load times included
    corrections.load_results_with_status(spark, small, layer, last)
    sql = corrections.BACKFILL_RESULT_STATUS_SQL.replace("FROM results", f"FROM results WHERE file_date IN ('{first}', '{last}')")
    assert compare_with_sql(layer.read("results").select(
        "result_id", "race_id", "driver_id", "constructor_id", "position", "points", "status_id", "file_date"), sql, small) == []
