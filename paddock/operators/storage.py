"""Small file-system helpers over Hadoop's FileSystem, so they work on any storage Spark reads.

The library deletes only folders it created itself during the same call (staging copies); table
data is replaced through Spark's own overwrite and partition commands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.session import work_dir


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one data file."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def remove_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this library created earlier in the same call."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows as a table in the shared working folder: computed once, whatever is built on them."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
