import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paddock.operators.history import RetentionError, VersionError, VersionedTable, commit_time
from paddock.session import local_path, work_dir

SCHEMA = "id long, name string, created date, updated date"


def on_match():
    return {"name": F.col("s.name"), "updated": F.current_date()}


def on_insert():
    return {"id": F.col("s.id"), "name": F.col("s.name"), "created": F.current_date()}


def state(df):
    return sorted((r.id, r.name, r.updated is not None) for r in df.collect())


@pytest.fixture()
def table(spark):
    t = VersionedTable.create(spark, work_dir(spark, "versioned"), spark.createDataFrame([], SCHEMA).schema)
    # Made-up people for the test.
    t.merge(spark.createDataFrame([(1, "ann"), (2, "bob")], "id long, name string"), ["id"], on_match(), on_insert())
    t.merge(spark.createDataFrame([(2, "BOB"), (3, "cy")], "id long, name string"), ["id"], on_match(), on_insert())
    t.delete(F.col("id") == 1)
    t.restore_deleted(2, ["id"])
    return t


def test_versions_and_history(spark, table):
    assert state(table.as_of_version(0)) == []
    assert state(table.as_of_version(1)) == [(1, "ann", False), (2, "bob", False)]
    assert state(table.as_of_version(2)) == [(1, "ann", False), (2, "BOB", True), (3, "cy", False)]
    assert state(table.as_of_version(3)) == [(2, "BOB", True), (3, "cy", False)]
    assert state(table.current()) == [(1, "ann", False), (2, "BOB", True), (3, "cy", False)]
    hist = [(r.version, r.operation, r.rows_inserted, r.rows_updated, r.rows_deleted, r.row_count)
            for r in table.history().collect()]
    assert hist == [(0, "CREATE", 0, 0, 0, 0), (1, "MERGE", 2, 0, 0, 2), (2, "MERGE", 1, 1, 0, 3),
                    (3, "DELETE", 0, 0, 1, 2), (4, "RESTORE", 1, 0, 0, 3)]
    with pytest.raises(VersionError):
        table.as_of_version(9)


def test_as_of_timestamp(spark, table):
    at = commit_time(table, 2) + dt.timedelta(microseconds=1)
    assert state(table.as_of_timestamp(at)) == state(table.as_of_version(2))
    with pytest.raises(VersionError):
        table.as_of_timestamp(commit_time(table, 0) - dt.timedelta(seconds=1))


def test_unfinished_write_is_invisible(spark, table):
    spark.createDataFrame([(9, "ghost", None, None, 0, "unfinished")],
                          "id long, name string, created date, updated date, _row_id long, commit_id string") \
        .write.mode("append").partitionBy("commit_id").parquet(table.path)
    assert 9 not in [r.id for r in VersionedTable(spark, table.path).current().collect()]


def test_purge_needs_override_and_erases(spark, table):
    with pytest.raises(RetentionError):
        table.purge(retain_hours=0)
    table.delete(F.col("id") == 2)
    table.purge(retain_hours=0, allow_short_retention=True)
    assert state(table.current()) == [(1, "ann", False), (3, "cy", False)]
    with pytest.raises(VersionError):
        table.as_of_version(2)
    assert len(table.history().collect()) == 6
    names = set()
    for f in glob.glob(os.path.join(local_path(table.path), "**", "*.parquet"), recursive=True):
        t = pq.read_table(f)
        if "name" in t.column_names:
            names.update(t.column("name").to_pylist())
    assert "bob" not in names and "BOB" not in names


def test_convert_plain_folder(spark):
    path = work_dir(spark, "plain")
    spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string").write.parquet(path)
    t = VersionedTable.convert(spark, path)
    assert sorted((r.id, r.v) for r in t.as_of_version(0).collect()) == [(1, "a"), (2, "b")]
    assert [r.version for r in t.history().collect()] == [0]
