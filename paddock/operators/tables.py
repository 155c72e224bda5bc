"""Storage layers and table writes over catalog-managed Parquet tables.

A layer is a catalog database with its own storage location (raw, processed, presentation).
Partitioned tables are rebalanced before a write: small partition values get one file each, and
large ones are split over several tasks.  Replacing only some partitions uses Spark's dynamic partition overwrite with
``insertInto``, which may read the table it writes; the setting is scoped to the write.  This assumes one writer per
table at a time; each partition is replaced when the write job commits, so readers never see half-written partitions,
but a write touching many partitions is not atomic across them.

A table of many ids with few rows each is partitioned by ranges of the id (``id_range``), so that its folders grow in size
and not only in number.  The range is a column of the stored table alone: it is worked out on writes and left out on reads.

A whole table is replaced by writing the new one under a name of its own, which then takes the old one's name.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.operators import storage
from paddock.session import work_dir

_DROP_BATCH = 500
ROW_COUNT = "paddock.row_count"
#: What a table's replacement is called while it is written, after the table's name.
NEXT = "__next"
#: Ends the name of a partition column that holds ranges of an id.
RANGE = "__range"
IDS_PER_RANGE = 1000


def id_range(column: str) -> str:
    """Partition by ranges of an id: neighbouring ids share a folder."""
    return column + RANGE


def partition_source(partition_by: str) -> str:
    """The column that decides in which partition a row lies."""
    return partition_by.removesuffix(RANGE)


def with_partition(df: DataFrame, partition_by: str | None) -> DataFrame:
    """The rows with their partition column, which is only missing if it holds ranges."""
    if partition_by is None or not partition_by.endswith(RANGE) or partition_by in df.columns:
        return df
    return df.withColumn(partition_by, F.expr(f"`{partition_source(partition_by)}` div {IDS_PER_RANGE}"))


@contextlib.contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change one setting of the session for a while."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _dynamic_partition_overwrite(spark: SparkSession):
    return _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


@contextlib.contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """The rows as files in the shared working folder, for several uses; removed at the end."""
    path = work_dir(df.sparkSession, f"stage-{label}")
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        storage.remove_staging(df.sparkSession, path)


def _rows_seen(observed: Observation) -> int | None:
    """Rows counted during a write; None if Spark could tell that there are none and left out the counting."""
    try:
        return observed.get["rows"]
    except Py4JJavaError:
        return None


def _literal(value) -> str:
    if value is None:
        raise ValueError("a NULL partition value cannot be named")
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_values(rows: DataFrame, partition_by: str) -> list:
    """Distinct values of the partitions that hold, or would hold, the rows: at most one for each folder that the catalog
    lists anyway."""
    return [r[0] for r in with_partition(rows, partition_by).select(partition_by).distinct().collect()]


def in_partitions(partition_by: str, values: list) -> Column:
    """Whether a row lies in one of the partitions, the one of NULL included."""
    listed = F.col(partition_by).isin([v for v in values if v is not None])
    return listed | F.col(partition_by).isNull() if None in values else listed


def scope_partitions(target: DataFrame, partition_by: str, touched: DataFrame | list) -> DataFrame:
    """Rows of ``target`` in the partitions whose values are in ``touched``, NULL included.

    The values become part of the query, so that Spark lists and reads only their folders.  A join would leave the choice
    to the run, but list all folders first.
    """
    return target.where(in_partitions(partition_by, touched if isinstance(touched, list) else partition_values(touched, partition_by)))


class Layer:
    """A catalog database whose managed tables live under one storage location.

    Each table's row count is kept as a table property and updated by every write from the rows
    it wrote and the rows of the partitions it replaced, so reporting a count never scans the
    table.  A table written by other means falls back to counting once.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")

    @classmethod
    def prepare(cls, spark: SparkSession, database: str, location: str, reset: bool = False) -> "Layer":
        """Create the layer's database; with ``reset`` first drop it and all its tables."""
        if reset:
            spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}'")
        return cls(spark, database, location)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _listed(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def exists(self, table: str) -> bool:
        """Whether the table is there.  If its replacement was stopped before it took the name, that is done first."""
        if not self._listed(table) and self._listed(table + NEXT):
            self._take_name(table)
        return self._listed(table)

    def read(self, table: str) -> DataFrame:
        stored = self._stored(table)
        return stored.drop(*[c for c in stored.columns if c.endswith(RANGE)])

    def _stored(self, table: str) -> DataFrame:
        """The table with its partition column, also if that holds ranges."""
        self.exists(table)
        return self.spark.table(self.name(table))

    def read_partitions(self, table: str, partition_by: str, touched: DataFrame | list) -> DataFrame:
        """Rows in the partitions that hold, or would hold, the rows of ``touched``, which may also list their values."""
        rows = scope_partitions(self._stored(table), partition_by, touched)
        return rows.drop(partition_by) if partition_by.endswith(RANGE) else rows

    def _take_name(self, table: str) -> None:
        """Give a complete replacement the name of its table."""
        self.spark.sql(f"ALTER TABLE {self.name(table + NEXT)} RENAME TO {self.name(table)}")
        if any(c.isPartition for c in self.spark.catalog.listColumns(self.name(table))):
            self.spark.catalog.recoverPartitions(self.name(table))

    def tables(self) -> list[str]:
        return sorted(t.name for t in self._tables())

    def _tables(self) -> list:
        """Catalog entries of the layer's tables; Spark lists the session's temporary views with every database."""
        return [t for t in self.spark.catalog.listTables(self.database) if not t.isTemporary and not t.name.endswith(NEXT)]

    def drop(self, table: str) -> None:
        for name in (table + NEXT, table):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(name)}")

    def _set_rows(self, table: str, rows: int) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('{ROW_COUNT}' = '{int(rows)}')")

    def _forget_rows(self, table: str) -> None:
        """Before a write: if it is interrupted, the missing property leads to a new count."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} UNSET TBLPROPERTIES IF EXISTS ('{ROW_COUNT}')")

    def row_count(self, table: str) -> int:
        """Rows stored, from the maintained property (counted once if it is missing)."""
        props = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}
        if ROW_COUNT in props:
            return int(props[ROW_COUNT])
        rows = self.read(table).count()
        self._set_rows(table, rows)
        return rows

    # Writes -------------------------------------------------------------------------------

    def save(self, df: DataFrame, table: str, partition_by: str | None = None, mode: str = "overwrite",
             clustered: bool = False) -> None:
        """Create or wholly replace a managed table.  ``df`` may read the table that it replaces.  The rows of ``clustered``
        ones already lie together by partition, so they are written where they are.

        The new table is complete before the old one is dropped and leaves its name to it, so a failure at any point
        leaves one of the two.
        """
        if mode != "overwrite" or not self.exists(table):
            self._create(df, table, partition_by, mode, clustered)
            return
        self.drop(table + NEXT)
        # Partitions that the catalog doesn't track move with their folder.
        with _setting(self.spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
            self._create(df, table + NEXT, partition_by, "errorifexists", clustered)
        self.spark.sql(f"DROP TABLE {self.name(table)}")
        self._take_name(table)

    def _create(self, df: DataFrame, table: str, partition_by: str | None, mode: str, clustered: bool) -> None:
        written = Observation()
        df = with_partition(df, partition_by).observe(written, F.count(F.lit(1)).alias("rows"))
        # Rebalancing gives a small partition value one file and splits a large one over several tasks.
        w = (df.hint("rebalance", F.col(partition_by)) if partition_by and not clustered else df).write.mode(mode).format("parquet")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.saveAsTable(self.name(table))
        self._set_rows(table, _rows_seen(written) or 0)

    def create_as(self, df: DataFrame, table: str) -> bool:
        """Materialise a query once; if the table exists nothing changes.  Returns True if created."""
        if self.exists(table):
            return False
        self.save(df, table, mode="errorifexists")
        return True

    def declare(self, table: str, columns: str, path: str | None = None) -> None:
        """Create an empty table with the given columns, external if a folder is named.  An existing one stays as it is."""
        where = f" LOCATION {_literal(path)}" if path else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet{where}")

    def publish(self, df: DataFrame, table: str, path: str) -> None:
        """Write the rows to a folder, replacing what it holds, and name it as an external table.  Dropping the table
        leaves the files."""
        df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(self.name(table))

    def register_files(self, table: str, path: str) -> None:
        """Name existing Parquet files as an external table; columns, also those in folder names, come from the files."""
        self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION {_literal(path)}")
        if self.spark.sql(f"DESCRIBE TABLE {self.name(table)}").where("col_name = '# Partition Information'").count():
            self.spark.catalog.recoverPartitions(self.name(table))

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows, matching columns by name; duplicates are kept."""
        before, added = self.row_count(table), Observation()
        columns = self._stored(table).columns
        ranges = next((c for c in columns if c.endswith(RANGE)), None)
        rows = with_partition(df, ranges).select(*columns).observe(added, F.count(F.lit(1)).alias("rows"))
        self._forget_rows(table)
        rows.write.insertInto(self.name(table), overwrite=False)
        self._set_rows(table, before + (_rows_seen(added) or 0))

    def _replace(self, rows: DataFrame, table: str, partition_by: str, in_place: bool = False) -> None:
        rows = with_partition(rows, partition_by).select(*self._stored(table).columns)
        with _dynamic_partition_overwrite(self.spark):
            (rows if in_place else rows.hint("rebalance", F.col(partition_by))).write.insertInto(self.name(table), overwrite=True)

    def overwrite_partitions(self, df: DataFrame, table: str, partition_by: str) -> None:
        """Create the table, or replace only the partitions present in ``df``, which may read the table."""
        if not self.exists(table):
            self.save(df, table, partition_by)
            return
        before, written = self.row_count(table), Observation()
        with staged(df.observe(written, F.count(F.lit(1)).alias("rows")), table) as rows:
            replaced = self.read_partitions(table, partition_by, rows).count()
            self._forget_rows(table)
            self._replace(rows, table, partition_by)
        self._set_rows(table, before - replaced + (_rows_seen(written) or 0))

    def change_partitions(self, table: str, partition_by: str, touched: DataFrame | list, change: Callable[[DataFrame], DataFrame],
                          may_empty: bool = False, in_place: bool = False) -> None:
        """Replace the partitions in ``touched`` by what ``change`` makes of their rows, in one pass.  A change ``in_place``
        only rewrites or drops single rows, so they are written by the tasks that read them.

        With ``may_empty``, partitions that it leaves without rows are looked for first and dropped; only their values
        reach the driver, to be named in the command.
        """
        before, old, new = self.row_count(table), Observation(), Observation()
        rows = self.read_partitions(table, partition_by, touched)
        emptied = []
        if may_empty:
            left = with_partition(change(rows), partition_by).select(partition_by).distinct()
            emptied = [r[0] for r in with_partition(rows, partition_by).select(partition_by).distinct().join(left, partition_by, "left_anti")
                       .where(F.col(partition_by).isNotNull()).collect()]
        n = F.count(F.lit(1)).alias("rows")
        changed = change(rows.observe(old, n)).observe(new, n)
        self._forget_rows(table)
        self._replace(changed, table, partition_by, in_place)
        self._drop_listed(table, partition_by, emptied)
        seen = _rows_seen(old), _rows_seen(new)
        if None not in seen:
            self._set_rows(table, before - seen[0] + seen[1])

    def _drop_listed(self, table: str, column: str, listed: list) -> None:
        for i in range(0, len(listed), _DROP_BATCH):
            specs = ", ".join(f"PARTITION ({column}={_literal(v)})" for v in listed[i:i + _DROP_BATCH])
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {specs}")

    def drop_partitions(self, table: str, column: str, values) -> int:
        """Drop the listed partition values; managed partitions lose their files."""
        listed = sorted({v for v in values if v is not None})
        before = self.row_count(table)
        dropped = self.read(table).where(F.col(column).isin(listed)).count() if listed else 0
        self._forget_rows(table)
        self._drop_listed(table, column, listed)
        self._set_rows(table, before - dropped)
        return len(listed)

    # Profiles -----------------------------------------------------------------------------

    def partition_profile(self, table: str, column: str) -> DataFrame:
        """Partition values of a stored table with their row counts."""
        return self.read(table).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))

    def profile(self) -> DataFrame:
        """Each table's kind, column count and row count."""
        rows = []
        for t in self._tables():
            cols = len(self.read(t.name).columns)
            rows.append((t.name, t.tableType, cols, self.row_count(t.name)))
        return self.spark.createDataFrame(rows, "table_name string, kind string, columns int, rows bigint")
