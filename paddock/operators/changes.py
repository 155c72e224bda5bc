"""Row-level changes (upsert, merge, insert-only merge, update, delete) on DataFrames and tables.

Parquet tables cannot be updated in place, so each change computes the next state of the rows it
may touch and rewrites only the partitions those rows live in.  Keys compare with ``=``: a NULL
key never matches and is inserted.  A NULL predicate changes nothing.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.tables import Layer, in_partitions, partition_source, partition_values, staged, with_partition

_REPEATED = "source holds a key more than once: "


class DuplicateKeyError(ValueError):
    """A merge source holds a key more than once, so a target row could be updated twice."""


@contextlib.contextmanager
def _repeats_named() -> Iterator[None]:
    """Give the failure of a query that met a repeated key its own type."""
    try:
        yield
    except Exception as exc:
        if _REPEATED not in str(exc):
            raise
        raise DuplicateKeyError(_REPEATED + str(exc).split(_REPEATED, 1)[1].splitlines()[0]) from exc


def one_row_per_key(df: DataFrame, keys, partition_by: str) -> DataFrame:
    """Equal rows once; a query that meets different rows of one key fails.  NULL keys may repeat.

    One shuffle and one sort do both, and leave the rows ordered by partition, as a write wants them.  ``partition_by``
    must follow from the keys; its column stays.
    """
    columns, near = df.columns, partition_source(partition_by)
    rows = with_partition(df, partition_by)
    rest = [c for c in columns if c != near]
    order = Window.partitionBy(*dict.fromkeys([partition_by, near])).orderBy(*sorted(rest, key=lambda c: c not in keys))
    rows = rows.repartition(partition_by).withColumn("_row", F.struct(*columns)).withColumn("_before", F.lag("_row").over(order))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & (F.col(k) == F.col(f"_before.{k}"))
    failure = F.raise_error(F.concat(F.lit(_REPEATED), F.to_json(F.struct(*keys)))).cast("boolean")
    new = F.when(F.col("_before").eqNullSafe(F.col("_row")), False).when(same_key, failure).otherwise(True)
    return rows.where(new).drop("_row", "_before")


def assert_unique_keys(df: DataFrame, keys) -> None:
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    dup = df.where(present).groupBy(*keys).count().where("count > 1")
    first = dup.limit(1).collect()
    if first:
        raise DuplicateKeyError(f"source holds key {first[0].asDict()} more than once")


def upsert(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Target rows whose key is not in the source, plus every source row."""
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source)


def insert_missing(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Insert-only merge: source rows whose key is new; existing rows stay even if they differ."""
    return target.unionByName(source.join(target.select(*keys), list(keys), "left_anti"))


def update(df: DataFrame, where: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rewrite columns of rows where the predicate is true; every assignment reads the old row."""
    hit = F.coalesce(where, F.lit(False))
    types = dict(df.dtypes)
    return df.withColumns({c: F.when(hit, e.cast(types[c])).otherwise(F.col(c)) for c, e in assignments.items()})


def delete(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where the predicate is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(where, F.lit(False)))


def merge(target: DataFrame, source: DataFrame, keys, on_match: dict[str, Column],
          on_insert: dict[str, Column], delete_when: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert with per-column expressions.

    Expressions refer to target columns as ``t.<col>`` and source columns as ``s.<col>``.  Matched
    rows take ``on_match`` (other columns keep their target value); new keys take ``on_insert``
    (unlisted columns NULL).  Returns the next state and a one-row count of inserted, updated and
    deleted rows.
    """
    cols = target.columns
    types = dict(target.dtypes)
    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = source.withColumn("_s", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")
    matched = F.col("t._t").isNotNull() & F.col("s._s").isNotNull()
    inserted = F.col("t._t").isNull()
    deleted = matched & F.coalesce(delete_when, F.lit(False)) if delete_when is not None else F.lit(False)
    out_cols = []
    for c in cols:
        keep = F.col(f"t.{c}")
        upd = on_match.get(c, keep)
        ins = on_insert.get(c, F.lit(None))
        out_cols.append(F.when(inserted, ins).when(matched, upd).otherwise(keep).cast(types[c]).alias(c))
    flagged = joined.select(*out_cols, F.when(deleted, "deleted").when(matched, "updated")
                            .when(inserted, "inserted").alias("_change"))
    nxt = flagged.where(F.coalesce(F.col("_change"), F.lit("")) != "deleted").drop("_change")
    counts = flagged.agg(F.count_if(F.col("_change") == "inserted").alias("rows_inserted"),
                         F.count_if(F.col("_change") == "updated").alias("rows_updated"),
                         F.count_if(F.col("_change") == "deleted").alias("rows_deleted"))
    return nxt, counts


def touched_partitions(target: DataFrame, source: DataFrame, keys, partition_by: str) -> DataFrame:
    """Values naming the partitions that a keyed change may rewrite: the source's own, plus, when the key does not
    fix the partition, those of target rows sharing a key with the source."""
    column = partition_source(partition_by)
    touched = source.select(column)
    if column not in keys:
        matched = target.select(*keys, column).join(source.select(*keys).distinct(), list(keys), "left_semi")
        touched = touched.unionByName(matched.select(column))
    return touched.distinct()


def upsert_table(layer: Layer, table: str, source: DataFrame, keys, partition_by: str, unique: bool = False,
                 clustered: bool = False) -> None:
    """Upsert ``source`` into a stored table partitioned by ``partition_by``.

    The source is evaluated once.  The first load creates the table.  Later loads replace only the partitions that hold a
    key of the source; rows for other partitions are appended, so that a delivery of new keys rewrites nothing.  A source
    whose keys are ``unique`` by its own making isn't checked again: the first load writes it straight to the table, where
    it is if ``clustered``.
    """
    if unique and not layer.exists(table):
        with _repeats_named():
            layer.save(source, table, partition_by, clustered=clustered)
        return
    with _repeats_named(), staged(source, table) as rows:
        if not unique:
            assert_unique_keys(rows, keys)
        if not layer.exists(table):
            layer.save(rows, table, partition_by)
            return
        moving = partition_source(partition_by) not in keys
        given = partition_values(rows, partition_by)
        known = layer.read(table) if moving else layer.read_partitions(table, partition_by, given)
        met = partition_values(known.join(rows.select(*keys), list(keys), "left_semi"), partition_by)
        replacing = F.coalesce(in_partitions(partition_by, met), F.lit(False))
        source = with_partition(rows, partition_by)
        if met:
            layer.change_partitions(
                table, partition_by, met, lambda old: old.join(rows.select(*keys), list(keys), "left_anti")
                .unionByName(source.where(replacing).select(*old.columns)), moving)
        if set(given) - set(met):
            layer.append(source.where(~replacing).hint("rebalance", F.col(partition_by)), table)


def insert_missing_into_table(layer: Layer, table: str, source: DataFrame, keys, partition_by: str) -> None:
    """``insert_missing`` applied to a stored partitioned table: new rows are appended, and nothing stored is rewritten.

    The source is evaluated once.  If the key fixes the partition, only stored keys that share the source's values of
    that column are compared.
    """
    near = partition_source(partition_by)
    with staged(source, table) as rows:
        known = layer.read(table)
        if near in keys:
            known = layer.read_partitions(table, partition_by, rows).join(F.broadcast(rows.select(near).distinct()), near, "left_semi")
        new = with_partition(rows.join(known.select(*keys), list(keys), "left_anti"), partition_by)
        layer.append(new.hint("rebalance", F.col(partition_by)), table)


def merge_table(layer: Layer, table: str, source: DataFrame, keys, partition_by: str,
                on_match: dict[str, Column], on_insert: dict[str, Column]) -> None:
    """``merge`` applied to a stored partitioned table, rewriting only the touched partitions.

    The table must exist.
    """
    if not layer.exists(table):
        raise ValueError(f"table {table} must exist before merging into it")
    with staged(source, table) as rows:
        assert_unique_keys(rows, keys)
        touched = touched_partitions(layer.read(table), rows, keys, partition_by)
        layer.change_partitions(table, partition_by, touched, lambda old: merge(old, rows, keys, on_match, on_insert)[0],
                                partition_source(partition_by) not in keys)


def partitions_where(target: DataFrame, where: Column, partition_by: str) -> DataFrame:
    """Partitions with a row for which the predicate is true."""
    return target.where(F.coalesce(where, F.lit(False))).select(partition_source(partition_by)).distinct()


def delete_from_table(layer: Layer, table: str, where: Column, partition_by: str) -> None:
    """Delete matching rows from a stored partitioned table; partitions left empty are dropped."""
    layer.change_partitions(table, partition_by, partitions_where(layer.read(table), where, partition_by),
                            lambda old: delete(old, where), may_empty=True, in_place=True)


def update_table(layer: Layer, table: str, where: Column, assignments: dict[str, Column],
                 partition_by: str) -> None:
    """Update matching rows of a stored partitioned table, rewriting only their partitions.

    Assignments must not change the partition column.
    """
    if partition_source(partition_by) in assignments:
        raise ValueError("updating the partition column would move rows between partitions")
    layer.change_partitions(table, partition_by, partitions_where(layer.read(table), where, partition_by),
                            lambda old: update(old, where, assignments), in_place=True)
