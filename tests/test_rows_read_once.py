"""Checks and analyses over large feeds read their rows once, and loads settle repeated rows in one pass."""

import pytest

from pyspark.sql import functions as F

from paddock.jobs import table_ops
from paddock.jobs.ingest import fresh_layer
from paddock.operators.changes import DuplicateKeyError, delete_from_table, one_row_per_key, update_table, upsert_table
from paddock.operators.tables import id_range
from paddock.plans.checks import validate_feed
from paddock.plans.strategy import team_pace_gap
from paddock.sources.landing import feed_schema


def reads(df, column):
    """How often the optimised query reads a source that has the column."""
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return sum(column in line and ("LogicalRDD" in line or "LocalRelation" in line) for line in plan)


def test_a_feed_is_validated_in_one_pass(spark):
    laps = spark.createDataFrame([(1, 1, 1, 5, "d1"), (1, 1, 1, 5, "d1"), (1, 1, 1, 6, "d1"), (1, None, 1, 5, "d1"), (1, 1, 1, 5, "d2")],
                                 "raceId long, driverId long, lap int, position int, file_date string")
    report = validate_feed(laps, "lap_times")
    assert sorted(map(tuple, report.collect())) == [("lap_times", "d1", 4, 1, 1, 1), ("lap_times", "d2", 1, 0, 0, 0)]
    assert reads(report, "position") + reads(report, "file_date") <= 2


def test_the_pace_gap_reads_the_laps_once(spark):
    laps = spark.createDataFrame([(1, 1, 1, 100), (1, 2, 1, 110), (1, 3, 1, 80), (1, 2, 2, None)], "race_id long, driver_id long, lap int, milliseconds int")
    results = spark.createDataFrame([(1, 1, 7), (1, 2, 8), (1, 3, None)], "race_id long, driver_id long, constructor_id long")
    gap = team_pace_gap(laps, results, spark.createDataFrame([(1, 2020)], "race_id long, race_year int"))
    assert {(r.constructor_id, r.races, round(r.median_gap, 6)) for r in gap.collect()} == {(7, 1, 0.25), (8, 1, 0.375)}
    assert reads(gap, "milliseconds") == 1


def test_equal_rows_are_loaded_once_and_different_rows_of_a_key_are_refused(spark):
    by, keys = id_range("race"), ["id", "race"]

    def source(rows):
        return one_row_per_key(spark.createDataFrame(rows, "id long, race long, v string"), keys, by)

    layer = fresh_layer(spark, "once")
    upsert_table(layer, "t", source([(1, 1, "a"), (1, 1, "a"), (1, 2000, None), (None, 1, "b"), (None, 1, "c")]), keys, by, unique=True, clustered=True)
    stored = {(1, 1, "a"), (1, 2000, None), (None, 1, "b"), (None, 1, "c")}
    assert {(r.id, r.race, r.v) for r in layer.read("t").collect()} == stored and layer.row_count("t") == 4
    for table in ("t", "new"):
        with pytest.raises(DuplicateKeyError):
            upsert_table(layer, table, source([(1, 1, "a"), (1, 1, "d")]), keys, by, unique=True, clustered=True)
    assert {(r.id, r.race, r.v) for r in layer.read("t").collect()} == stored and layer.tables() == ["t"]


def test_an_upsert_of_new_keys_rewrites_no_stored_file(spark):
    by, keys = id_range("race"), ["id", "race"]
    layer = fresh_layer(spark, "new_keys")

    def load(rows):
        upsert_table(layer, "t", spark.createDataFrame(rows, "id long, race long, v string"), keys, by)
        return set(layer.read("t").inputFiles()), {(r.id, r.race, r.v) for r in layer.read("t").collect()}

    first, _ = load([(1, 1, "a"), (1, 2000, "a")])
    second, _ = load([(2, 1, "b"), (1, 5000, "b"), (1, None, "b")])
    assert first < second
    third, stored = load([(2, 1, "c"), (2, 2000, "c")])
    assert stored == {(1, 1, "a"), (2, 1, "c"), (1, 2000, "a"), (2, 2000, "c"), (1, 5000, "b"), (1, None, "b")}
    assert len(third & first) == 1 and layer.row_count("t") == 6


def test_changes_of_single_rows_are_written_where_they_are_read(spark, monkeypatch):
    layer, by, gathered = fresh_layer(spark, "in_place"), id_range("race"), []
    layer.save(spark.createDataFrame([(1, 1), (2, 1), (3, 2000), (4, 5000)], "id long, race long"), "t", by)
    frame = type(spark.range(1))
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda self, name, *a: gathered.append(name) or hint(self, name, *a))
    update_table(layer, "t", F.col("id") == 3, {"id": F.lit(30)}, by)
    delete_from_table(layer, "t", F.col("id").isin(1, 4), by)
    assert {tuple(r) for r in layer.read("t").collect()} == {(2, 1), (30, 2000)} and layer.row_count("t") == 2
    assert not gathered and spark.sql(f"SHOW PARTITIONS {layer.name('t')}").count() == 2


def test_checked_results_are_stored_once(spark, monkeypatch, tmp_path):
    # Made up for the test: the second delivery corrects result 3, and four results break a rule each.
    results = [(1, 1, 7, 5, 1.0, "d1"), (2, 1, 8, 5, 1.0, "d1"), (3, 1, 7, None, 1.0, "d1"), (3, 1, 7, 5, 1.0, "d2"), (4, 1, 7, None, 1.0, "d1"),
               (5, 2000, 7, 5, -1.0, "d1"), (None, 1, 7, 5, 1.0, "d1"), (6, 2000, 7, 5, 0.0, "d1")]
    names = ["resultId", "raceId", "driverId", "constructorId", "points", "file_date"]
    for feed, rows in (("results", [dict(zip(names, r)) for r in results]), ("drivers", [{"driverId": 7, "file_date": d} for d in ("d1", "d2")])):
        spark.createDataFrame(rows, feed_schema(feed)).write.parquet(f"{tmp_path}/{feed}.parquet")
    layer, saved = fresh_layer(spark, "checked"), []
    save = layer.save
    monkeypatch.setattr(layer, "save", lambda df, table, *a, **b: saved.append(table) or save(df, table, *a, **b))
    monkeypatch.setattr(table_ops, "fresh_layer", lambda *_: layer)
    failed = {(r.result_id, r.reason) for r in table_ops.quarantine_bad_results(spark, str(tmp_path)).collect()}
    assert failed == {(None, "null_key"), (2, "unknown_driver"), (4, "null_constructor"), (5, "bad_points")}
    assert sorted(r.result_id for r in layer.read("results").collect()) == [1, 3, 6] and sorted(saved) == ["results", "results_quarantine"]
