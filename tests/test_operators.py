import os
import uuid

import pytest
from pyspark.sql import functions as F

from paddock.operators import changes as C
from paddock.operators.tables import Layer
from paddock.session import work_dir, local_path


def _order(t):
    return tuple((x is None, x if x is not None else 0) for x in t)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_upsert_replaces_matching_keys_and_null_keys_never_match(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    s = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], "k int, v string")
    got = rows(C.upsert(t, s, ["k"]), "k", "v")
    assert got == sorted([(1, "a"), (2, "B"), (3, "C"), (None, "n"), (None, "N")], key=_order)


def test_insert_missing_keeps_existing_rows(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    s = spark.createDataFrame([(2, "changed"), (3, "c")], "k int, v string")
    assert rows(C.insert_missing(t, s, ["k"]), "k", "v") == [(1, "a"), (2, "b"), (3, "c")]


def test_update_and_delete_leave_null_predicates_alone(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 20.0), (None, 9.0)], "position int, points float")
    upd = C.update(df, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})
    assert rows(upd, "position", "points") == sorted([(1, 10.0), (2, 9.0), (None, 9.0)], key=_order)
    kept = C.delete(df, F.col("position") > 1)
    assert sorted(r.points for r in kept.collect()) == [5.0, 9.0]


def test_merge_counts_and_expressions(spark):
    t = spark.createDataFrame([(1, "a", None), (2, "b", None)], "k int, v string, touched string")
    s = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    nxt, counts = C.merge(t, s, ["k"], {"v": F.col("s.v"), "touched": F.lit("yes")},
                          {"k": F.col("s.k"), "v": F.col("s.v")})
    assert rows(nxt, "k", "v", "touched") == [(1, "a", None), (2, "B", "yes"), (3, "C", None)]
    c = counts.first()
    assert (c.rows_inserted, c.rows_updated, c.rows_deleted) == (1, 1, 0)


def test_duplicate_source_keys_are_rejected(spark):
    s = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(C.DuplicateKeyError):
        C.assert_unique_keys(s, ["k"])


def _layer(spark):
    return Layer.prepare(spark, f"t_{uuid.uuid4().hex[:8]}", work_dir(spark, "layer"))


def _files(path):
    out = {}
    for root, _, names in os.walk(local_path(path)):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_upsert_table_rewrites_only_touched_partitions(spark):
    layer = _layer(spark)
    first = spark.createDataFrame([(1, 10, "a"), (2, 10, "b"), (3, 20, "c")], "id long, race long, v string")
    C.upsert_table(layer, "t", first, ["id", "race"], "race")
    loc = f"{layer.location}/t"
    untouched = {p: m for p, m in _files(loc).items() if "race=20" in p}
    C.upsert_table(layer, "t", spark.createDataFrame([(2, 10, "B"), (4, 10, "d")], "id long, race long, v string"),
                   ["id", "race"], "race")
    assert rows(layer.read("t"), "id", "race", "v") == [(1, 10, "a"), (2, 10, "B"), (3, 20, "c"), (4, 10, "d")]
    after = _files(loc)
    assert all(after.get(p) == m for p, m in untouched.items())
    assert layer.row_count("t") == layer.read("t").count() == 4


def test_delete_from_table_drops_emptied_partitions(spark):
    layer = _layer(spark)
    df = spark.createDataFrame([(1, 10, 12), (2, 10, 1), (3, 20, 15), (4, 30, None)],
                               "id long, race long, position int")
    layer.save(df, "t", "race")
    C.delete_from_table(layer, "t", F.col("position") > 10, "race")
    assert rows(layer.read("t"), "id") == [(2,), (4,)]
    assert not os.path.exists(local_path(f"{layer.location}/t/race=20"))
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {layer.name('t')}").collect()]
    assert sorted(parts) == ["race=10", "race=30"]
    assert layer.row_count("t") == 2


def test_overwrite_partitions_keeps_other_partitions(spark):
    layer = _layer(spark)
    layer.overwrite_partitions(spark.createDataFrame([(1, 2020), (2, 2021)], "id long, race_year int"), "t", "race_year")
    layer.overwrite_partitions(spark.createDataFrame([(3, 2021)], "id long, race_year int"), "t", "race_year")
    assert rows(layer.read("t"), "id", "race_year") == [(1, 2020), (3, 2021)]
    layer.append(spark.createDataFrame([(3, 2021)], "id long, race_year int"), "t")
    assert layer.row_count("t") == layer.read("t").count() == 3


def test_create_as_is_a_no_op_when_present(spark):
    layer = _layer(spark)
    assert layer.create_as(spark.createDataFrame([(1,)], "x int"), "c")
    assert not layer.create_as(spark.createDataFrame([(2,)], "x int"), "c")
    assert rows(layer.read("c"), "x") == [(1,)]
