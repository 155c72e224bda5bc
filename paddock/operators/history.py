"""Versioned tables over plain Parquet: history kept as data, with as-of reads, restore and purge.

Layout under a table folder ``P``:

* ``P/commit_id=<id>/``  row versions added by a commit, each with a ``_row_id`` unique within it.
  Reading ``P`` as a plain Parquet folder therefore still works and shows every row version.
* ``P/_ends/commit_id=<id>/``  the row versions a commit closed (updated or deleted).
* ``P/_log/``  one row per committed version: version, commit id, time, operation and counts.
* ``P/_schema/`` the table's columns;  ``P/_purges/`` the versions erased by purges.

Writers append the new row versions and closures first and the log row last, so a reader (which
only looks at commits named in the log) never sees an unfinished write, and a retried write uses
a fresh commit id, leaving an abandoned one unread.  One writer per table at a time is assumed.
As-of reads name the committed ids as literals, so Spark prunes partitions at planning time; the
log holds one row per version, so reading it is cheap.  A purge rewrites the table keeping only
row versions still visible at or after its horizon; Spark's overwrite removes the old files.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from paddock.operators import storage
from paddock.operators.changes import assert_unique_keys
from paddock.session import work_dir

DEFAULT_RETENTION_HOURS = 168

_LOG_SCHEMA = StructType([
    StructField("version", LongType()), StructField("commit", StringType()),
    StructField("committed_at", TimestampType()), StructField("committed_micros", LongType()),
    StructField("operation", StringType()),
    StructField("rows_inserted", LongType()), StructField("rows_updated", LongType()),
    StructField("rows_deleted", LongType()), StructField("row_count", LongType()),
])
_ENDS_SCHEMA = StructType([StructField("_row_commit", StringType()), StructField("_row_id", LongType()),
                           StructField("commit_id", StringType())])
_PURGE_SCHEMA = StructType([StructField("horizon", LongType()), StructField("purged_at", TimestampType())])


class VersionError(LookupError):
    """The requested version does not exist or its data was erased by a purge."""


class RetentionError(ValueError):
    """A purge would keep less history than the safe minimum and no override was given."""


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # Layout ---------------------------------------------------------------------------------

    def _sub(self, name: str) -> str:
        return f"{self.path}/_{name}"

    def exists(self) -> bool:
        return storage.has_data(self.spark, self._sub("log"))

    @property
    def schema(self) -> StructType:
        text = self.spark.read.parquet(self._sub("schema")).first()[0]
        return StructType.fromJson(json.loads(text))

    def _row_schema(self) -> StructType:
        return StructType(self.schema.fields + [StructField("_row_id", LongType()),
                                                StructField("commit_id", StringType())])

    def _rows_df(self) -> DataFrame:
        return self.spark.read.schema(self._row_schema()).parquet(self.path)

    def _ends_df(self) -> DataFrame:
        if not storage.has_data(self.spark, self._sub("ends")):
            return self.spark.createDataFrame([], _ENDS_SCHEMA)
        return self.spark.read.schema(_ENDS_SCHEMA).parquet(self._sub("ends"))

    def log(self) -> DataFrame:
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self._sub("log"))

    def _log_rows(self) -> list:
        return sorted(self.log().collect(), key=lambda r: r.version)

    def _purge_horizon(self) -> int:
        if not storage.has_data(self.spark, self._sub("purges")):
            return 0
        h = self.spark.read.schema(_PURGE_SCHEMA).parquet(self._sub("purges")).agg(F.max("horizon")).first()[0]
        return int(h or 0)

    # Creation -------------------------------------------------------------------------------

    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: StructType) -> "VersionedTable":
        """An empty versioned table: version 0."""
        table = cls(spark, path)
        if table.exists():
            raise FileExistsError(f"a versioned table already exists at {path}")
        table._write_schema(schema)
        table._commit("CREATE", None, None)
        return table

    @classmethod
    def convert(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Turn a plain Parquet folder into a versioned table in place; its rows become version 0."""
        table = cls(spark, path)
        if table.exists():
            raise FileExistsError(f"{path} is already a versioned table")
        plain = spark.read.parquet(path)
        stage = work_dir(spark, "convert")
        try:
            plain.write.parquet(stage)
            staged = spark.read.parquet(stage)
            commit = uuid.uuid4().hex
            (staged.withColumn("_row_id", F.monotonically_increasing_id())
             .withColumn("commit_id", F.lit(commit))
             .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("commit_id").parquet(table.path))
            table._write_schema(plain.schema)
            table._commit("CONVERT", None, None, commit=commit)
        finally:
            storage.remove_staging(spark, stage)
        return table

    def _write_schema(self, schema: StructType) -> None:
        self.spark.createDataFrame([(schema.json(),)], "schema string").write.mode("overwrite").parquet(
            self._sub("schema"))

    # Reads ----------------------------------------------------------------------------------

    def _state(self, version: int, with_meta: bool = False) -> DataFrame:
        commits = [r.commit for r in self._log_rows() if r.version <= version]
        rows = self._rows_df().where(F.col("commit_id").isin(commits))
        ends = self._ends_df().where(F.col("commit_id").isin(commits)).select("_row_commit", "_row_id")
        live = rows.join(ends, (rows["commit_id"] == ends["_row_commit"]) & (rows["_row_id"] == ends["_row_id"]),
                         "left_anti")
        cols = [f.name for f in self.schema.fields]
        return live.select(*cols, "_row_id", "commit_id") if with_meta else live.select(*cols)

    def latest_version(self) -> int:
        rows = self._log_rows()
        if not rows:
            raise VersionError(f"no committed version at {self.path}")
        return rows[-1].version

    def as_of_version(self, version: int) -> DataFrame:
        """The table exactly as it was after ``version``."""
        known = {r.version for r in self._log_rows()}
        if version not in known:
            raise VersionError(f"version {version} does not exist")
        if version < self._purge_horizon():
            raise VersionError(f"version {version} was erased by a purge")
        return self._state(version)

    def as_of_timestamp(self, ts: dt.datetime) -> DataFrame:
        """The latest version committed at or before ``ts``."""
        limit = _micros(ts)
        eligible = [r.version for r in self._log_rows() if r.committed_micros <= limit]
        if not eligible:
            raise VersionError(f"no version committed at or before {ts}")
        return self.as_of_version(max(eligible))

    def current(self) -> DataFrame:
        return self._state(self.latest_version())

    def history(self) -> DataFrame:
        return self.log().select("version", "operation", "rows_inserted", "rows_updated", "rows_deleted",
                                 "row_count", "committed_at").orderBy("version")

    # Changes --------------------------------------------------------------------------------

    def merge(self, source: DataFrame, keys, on_match: dict[str, Column], on_insert: dict[str, Column]) -> int:
        """Upsert with per-column expressions (``t.<col>`` old row, ``s.<col>`` source row).

        Rejects a source holding a key twice.  Returns the new version.
        """
        assert_unique_keys(source, keys)
        schema = self.schema
        cur = self._state(self.latest_version(), with_meta=True).alias("t")
        src = source.alias("s")
        cond = None
        for k in keys:
            c = F.col(f"t.{k}") == F.col(f"s.{k}")
            cond = c if cond is None else cond & c
        joined = src.join(cur, cond, "left")
        matched = F.col("t._row_id").isNotNull()
        values = [F.when(matched, on_match.get(f.name, F.col(f"t.{f.name}")))
                  .otherwise(on_insert.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
                  for f in schema.fields]
        changes = joined.select(*values, F.col("t.commit_id").alias("_row_commit"),
                                F.col("t._row_id").alias("_old_row_id"))
        return self._apply("MERGE", changes)

    def delete(self, where: Column) -> int:
        """Close the current rows where ``where`` is true (NULL keeps the row)."""
        cur = self._state(self.latest_version(), with_meta=True)
        closed = cur.where(F.coalesce(where, F.lit(False))).select(
            F.col("commit_id").alias("_row_commit"), F.col("_row_id"))
        return self._commit("DELETE", None, closed)

    def restore_deleted(self, version: int, keys) -> int:
        """Bring back rows of ``version`` whose key is missing now; other rows keep later changes."""
        old = self.as_of_version(version)
        now_keys = self.current().select(*keys)
        missing = old.join(now_keys, list(keys), "left_anti")
        return self._commit("RESTORE", missing, None)

    def purge(self, retain_hours: float = DEFAULT_RETENTION_HOURS, allow_short_retention: bool = False,
              now: dt.datetime | None = None) -> int:
        """Erase row versions superseded at or before the horizon: the latest version committed
        at or before ``now - retain_hours``.  Versions before the horizon can no longer be read;
        the history still lists them.  Returns the horizon (or -1 when nothing qualifies)."""
        if retain_hours < DEFAULT_RETENTION_HOURS and not allow_short_retention:
            raise RetentionError(f"retaining {retain_hours} hours is below the {DEFAULT_RETENTION_HOURS}-hour "
                                 "minimum; pass allow_short_retention=True to erase more history")
        cutoff = _micros(now or dt.datetime.now(dt.timezone.utc)) - int(retain_hours * 3600 * 1_000_000)
        log_rows = self._log_rows()
        eligible = [r.version for r in log_rows if r.committed_micros <= cutoff]
        if not eligible:
            return -1
        horizon = max(eligible)
        closed_by = [r.commit for r in log_rows if r.version <= horizon]
        rows = self._rows_df()
        ends = self._ends_df()
        gone = ends.where(F.col("commit_id").isin(closed_by)).select("_row_commit", "_row_id")
        keep_rows = rows.join(gone, (rows["commit_id"] == gone["_row_commit"]) & (rows["_row_id"] == gone["_row_id"]),
                              "left_anti")
        keep_ends = ends.where(~F.col("commit_id").isin(closed_by))
        stage = work_dir(self.spark, "purge")
        keep_rows.write.parquet(f"{stage}/rows")
        keep_ends.write.parquet(f"{stage}/ends")
        self.log().write.parquet(f"{stage}/log")
        self.spark.read.parquet(self._sub("schema")).write.parquet(f"{stage}/schema")
        purges = self.spark.createDataFrame([(horizon, dt.datetime.now(dt.timezone.utc))], _PURGE_SCHEMA)
        if storage.has_data(self.spark, self._sub("purges")):
            purges = purges.unionByName(self.spark.read.schema(_PURGE_SCHEMA).parquet(self._sub("purges")))
        purges.write.parquet(f"{stage}/purges")
        spark = self.spark
        (spark.read.schema(self._row_schema()).parquet(f"{stage}/rows")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("commit_id").parquet(self.path))
        spark.read.schema(_ENDS_SCHEMA).parquet(f"{stage}/ends").write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy("commit_id").parquet(self._sub("ends"))
        spark.read.schema(_LOG_SCHEMA).parquet(f"{stage}/log").write.mode("overwrite").parquet(self._sub("log"))
        spark.read.parquet(f"{stage}/schema").write.mode("overwrite").parquet(self._sub("schema"))
        spark.read.schema(_PURGE_SCHEMA).parquet(f"{stage}/purges").write.mode("overwrite").parquet(self._sub("purges"))
        # The staged copy is the only other copy while the table is rewritten, so it is removed
        # only after every part has been written back.
        storage.remove_staging(self.spark, stage)
        return horizon

    # Commit ---------------------------------------------------------------------------------

    def _apply(self, operation: str, changes: DataFrame) -> int:
        """Stage a change set (new values plus the row versions they replace) once, then commit."""
        stage = work_dir(self.spark, "change")
        try:
            changes.write.parquet(stage)
            staged = self.spark.read.parquet(stage)
            cols = [f.name for f in self.schema.fields]
            closed = staged.where(F.col("_old_row_id").isNotNull()).select(
                "_row_commit", F.col("_old_row_id").alias("_row_id"))
            return self._commit(operation, staged.select(*cols), closed)
        finally:
            storage.remove_staging(self.spark, stage)

    def _commit(self, operation: str, new_rows: DataFrame | None, closed: DataFrame | None,
                commit: str | None = None) -> int:
        log_rows = self._log_rows() if self.exists() else []
        version = log_rows[-1].version + 1 if log_rows else 0
        commit = commit or uuid.uuid4().hex
        n_new = n_closed = 0
        if new_rows is not None:
            (new_rows.withColumn("_row_id", F.monotonically_increasing_id()).withColumn("commit_id", F.lit(commit))
             .write.mode("append").partitionBy("commit_id").parquet(self.path))
        if new_rows is not None or operation == "CONVERT":
            n_new = self._rows_df().where(F.col("commit_id") == commit).count()
        if closed is not None:
            closed.withColumn("commit_id", F.lit(commit)).write.mode("append").partitionBy("commit_id").parquet(
                self._sub("ends"))
            n_closed = self._ends_df().where(F.col("commit_id") == commit).count()
        if operation == "MERGE":
            inserted, updated, deleted = n_new - n_closed, n_closed, 0
        elif operation == "DELETE":
            inserted, updated, deleted = 0, 0, n_closed
        else:
            inserted, updated, deleted = n_new, 0, 0
        previous = log_rows[-1].row_count if log_rows else 0
        committed_at = dt.datetime.now(dt.timezone.utc)
        if log_rows and log_rows[-1].committed_micros >= _micros(committed_at):
            committed_at = _from_micros(log_rows[-1].committed_micros + 1000)
        entry = [(version, commit, committed_at, _micros(committed_at), operation, inserted, updated, deleted,
                  previous + inserted - deleted)]
        self.spark.createDataFrame(entry, _LOG_SCHEMA).write.mode("append").parquet(self._sub("log"))
        return version


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(ts: dt.datetime) -> int:
    """Microseconds since the epoch; a naive time is taken as UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - _EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def _from_micros(us: int) -> dt.datetime:
    return _EPOCH + dt.timedelta(microseconds=us)


def commit_time(table: "VersionedTable", version: int) -> dt.datetime:
    """The UTC commit time of a version, to microsecond precision."""
    for r in table._log_rows():
        if r.version == version:
            return _from_micros(r.committed_micros)
    raise VersionError(f"version {version} does not exist")
