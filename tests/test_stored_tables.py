"""Stored tables stay whole and exact through moves, failures and erasure."""

import pytest
from pyspark.sql import functions as F

from paddock.jobs import table_ops
from paddock.jobs.ingest import fresh_layer, load_feed
from paddock.operators.changes import DuplicateKeyError, delete_from_table, insert_missing_into_table, upsert_table
from paddock.operators.tables import id_range, scope_partitions, staged
from paddock.sources.landing import delivery_dates


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_row_that_changes_partition_is_stored_once(spark):
    layer = fresh_layer(spark, "moves")
    upsert_table(layer, "t", spark.createDataFrame([(1, "a", 2001), (2, "b", 2002)], "id int, v string, season int"), ["id"], "season")
    upsert_table(layer, "t", spark.createDataFrame([(1, "c", 2002)], "id int, v string, season int"), ["id"], "season")
    assert rows(layer.read("t").select("id", "v", "season")) == [(1, "c", 2002), (2, "b", 2002)]
    assert layer.row_count("t") == 2


def test_repeated_source_keys_are_rejected(spark):
    layer = fresh_layer(spark, "repeats")
    with pytest.raises(DuplicateKeyError):
        upsert_table(layer, "t", spark.createDataFrame([(1, 2001), (1, 2002)], "id int, season int"), ["id"], "season")


def test_a_failed_overwrite_leaves_the_old_table(spark):
    layer = fresh_layer(spark, "failures")
    layer.save(spark.range(3), "t")
    with pytest.raises(Exception, match="made to fail"):
        layer.save(spark.range(5).where(F.raise_error(F.lit("made to fail")).isNull()), "t")
    assert layer.read("t").count() == layer.row_count("t") == 3


@pytest.mark.parametrize("partition_by", [None, "p"])
def test_a_replacement_stopped_at_any_command_leaves_a_whole_table(spark, monkeypatch, partition_by):
    old, new = ({(k, k % n) for k in range(size)} for size, n in ((6, 3), (8, 2)))
    outcomes = set()
    for allowed in range(12):
        layer, left = fresh_layer(spark, "stopped"), [allowed]
        layer.save(spark.createDataFrame(sorted(old), "id long, p long"), "t", partition_by)
        run = spark.sql

        def limited(command, *args, run=run, left=left):
            if left[0] == 0:
                raise OSError("made to fail")
            left[0] -= 1
            return run(command, *args)

        with monkeypatch.context() as m:
            m.setattr(spark, "sql", limited)
            try:
                layer.save(layer.read("t").limit(0).unionByName(spark.createDataFrame(sorted(new), "id long, p long")), "t", partition_by)
            except OSError:
                pass
        found = {(r.id, r.p) for r in layer.read("t").collect()}
        assert found in (old, new) and layer.row_count("t") == len(found) and layer.tables() == ["t"]
        outcomes.add(len(found))
        if left[0]:
            break
    assert outcomes == {6, 8} and left[0]


def test_changes_reach_rows_without_a_partition(spark):
    layer = fresh_layer(spark, "nulls")
    schema = "id int, v string, season int"
    upsert_table(layer, "t", spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "a", 2001)], schema), ["id"], "season")
    upsert_table(layer, "t", spark.createDataFrame([(2, "b", None), (4, "b", 2002)], schema), ["id"], "season")
    assert {(r.id, r.v) for r in layer.read("t").collect()} == {(1, "a"), (2, "b"), (3, "a"), (4, "b")}
    assert layer.row_count("t") == 4


def test_only_touched_partitions_are_read(spark):
    layer = fresh_layer(spark, "pruned")
    layer.save(spark.range(40).selectExpr("id", "id % 20 as p"), "t", "p")
    scoped = scope_partitions(layer.read("t"), "p", spark.range(3, 5).selectExpr("id as p"))
    assert scoped.count() == 4
    assert "PartitionFilters: [p" in scoped._jdf.queryExecution().toString()


def test_neighbouring_ids_share_a_folder(spark):
    layer, by = fresh_layer(spark, "ranges"), id_range("race")

    def partitions():
        return spark.sql(f"SHOW PARTITIONS {layer.name('t')}").count()

    upsert_table(layer, "t", spark.range(2500).selectExpr("id as race", "'a' as v"), ["race"], by)
    upsert_table(layer, "t", spark.createDataFrame([(2100, "b"), (9000, "b")], "race long, v string"), ["race"], by)
    assert layer.read("t").columns == ["race", "v"] and partitions() == 4
    assert rows(layer.read("t").where("v = 'b'")) == [(2100, "b"), (9000, "b")]
    assert layer.row_count("t") == layer.read("t").count() == 2501
    delete_from_table(layer, "t", F.col("race") >= 1999, by)
    assert partitions() == 2 and layer.row_count("t") == layer.read("t").count() == 1999
    assert [(r.table_name, r["columns"]) for r in layer.profile().collect()] == [("t", 2)]


def test_a_processed_table_has_fewer_folders_than_races(spark, small):
    layer = fresh_layer(spark, "folders")
    load_feed(spark, small, layer, "results", delivery_dates(spark, small, ["results"])[0])
    races = layer.read("results").select("race_id").distinct().count()
    assert spark.sql(f"SHOW PARTITIONS {layer.name('results')}").count() < races


def test_views_of_the_session_are_no_tables_of_a_layer(spark):
    layer = fresh_layer(spark, "views")
    layer.save(spark.range(3), "t")
    spark.range(1).createOrReplaceTempView("a_view_of_the_session")
    try:
        assert layer.tables() == ["t"] and [r.table_name for r in layer.profile().collect()] == ["t"]
    finally:
        spark.catalog.dropTempView("a_view_of_the_session")


def test_row_count_after_an_interrupted_load(spark, monkeypatch):
    layer = fresh_layer(spark, "interrupted")
    layer.save(spark.range(2), "t")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(layer, "_set_rows", stop)
        layer.append(spark.range(2), "t")
    assert layer.row_count("t") == 4


def test_declared_tables_hold_equal_rows(spark, small):
    table = table_ops.declare_results_table(spark, small)
    counts = {r.table_kind: r["count"] for r in table.groupBy("table_kind").count().collect()}
    assert counts["MANAGED"] == counts["EXTERNAL"] > 0
    halves = [table.where(F.col("table_kind") == kind).drop("table_kind", "created_date") for kind in counts]
    assert halves[0].exceptAll(halves[1]).isEmpty()


def test_tables_without_rows(spark):
    layer = fresh_layer(spark, "empty")
    with staged(spark.range(5).withColumn("p", F.lit(1)).where("id > 7"), "none") as none:
        layer.save(none, "t", "p")
        assert layer.row_count("t") == 0
        layer.overwrite_partitions(spark.range(3).withColumn("p", F.lit(1)), "t", "p")
        layer.overwrite_partitions(none, "t", "p")
        layer.append(none, "t")
    assert layer.row_count("t") == layer.read("t").count() == 3


def test_an_insert_only_merge_rewrites_no_stored_file(spark):
    layer, by, keys = fresh_layer(spark, "inserts"), id_range("race"), ["race", "id"]
    schema = "race long, id long, v string"
    layer.save(spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (2000, 1, "a"), (1, None, "a")], schema), "t", by)
    before = set(layer.read("t").inputFiles())
    source = spark.createDataFrame([(1, 1, "b"), (1, 3, "b"), (1, None, "b"), (5000, 1, "b"), (None, 1, "b")], schema)
    insert_missing_into_table(layer, "t", source, keys, by)
    assert sorted(map(str, map(tuple, layer.read("t").collect()))) == sorted(map(str, [
        (1, 1, "a"), (1, 2, "a"), (2000, 1, "a"), (1, None, "a"), (1, 3, "b"), (1, None, "b"), (5000, 1, "b"), (None, 1, "b")]))
    assert before < set(layer.read("t").inputFiles()) and layer.row_count("t") == 8
