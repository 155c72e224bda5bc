"""Data checks and change detection over delivered and current tables.

Change detection compares rows with NULL-safe equality of whole value structs, so a NULL that
stays NULL is not a change.  Delivery order comes from a window over the distinct delivery dates,
which is as small as the number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.feeds import FEEDS, LOAD_ORDER

DESCRIBED_COLUMNS = ("grid", "position", "points", "laps", "milliseconds")


def rows_per_key(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """Row count per key, largest first."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc())


def duplicate_keys(df: DataFrame, keys, name: str = "rows") -> DataFrame:
    """Keys held by more than one row, with their counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))


def deduplicate(df: DataFrame, keys, order_by) -> DataFrame:
    """One row per key: the first by ``order_by`` (a column or list of columns)."""
    order = order_by if isinstance(order_by, (list, tuple)) else [order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def describe(df: DataFrame, columns=DESCRIBED_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per numeric column.

    One aggregation pass computes every statistic, then a ``stack`` turns columns into rows.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`" for c in columns)
    return wide.selectExpr(
        f"stack({len(columns)}, {parts}) AS (column_name, n, mean, stddev, min, max)")


def top_rows(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows in a total order (a per-partition top-k, then a merge)."""
    return df.orderBy(*order).limit(k)


def orphan_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                   constructors: DataFrame) -> DataFrame:
    """Current results referring to a race, driver or team missing from the dimensions."""
    def known(dim: DataFrame, key: str, flag: str) -> DataFrame:
        return dim.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))

    joined = (results.select("result_id", "race_id", "driver_id", "constructor_id")
              .join(known(races, "race_id", "_r"), "race_id", "left")
              .join(known(drivers, "driver_id", "_d"), "driver_id", "left")
              .join(known(constructors, "constructor_id", "_c"), "constructor_id", "left"))
    flagged = joined.select(
        "result_id", "race_id", "driver_id", "constructor_id",
        F.col("_r").isNull().alias("missing_race"),
        F.col("_d").isNull().alias("missing_driver"),
        F.col("_c").isNull().alias("missing_constructor"))
    return flagged.where(F.col("missing_race") | F.col("missing_driver") | F.col("missing_constructor"))


def affected_seasons(results: DataFrame, races: DataFrame) -> DataFrame:
    """Distinct (delivery, season) pairs: each result joined to the calendar of its own delivery."""
    cal = races.select(F.col("raceId").alias("raceId"), "year", "file_date").distinct()
    return (results.select("raceId", "file_date").distinct()
            .join(cal, ["raceId", "file_date"])
            .select("file_date", F.col("year").alias("race_year")).distinct())


def _value_struct(df: DataFrame, exclude) -> F.Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude])


def late_corrections(results: DataFrame, races: DataFrame, keys=("resultId", "raceId")) -> DataFrame:
    """Rows re-sent in a later delivery that differ from the key's previous delivered row."""
    value_cols = [c for c in results.columns if c not in ("file_date",)]
    distinct_rows = results.dropDuplicates()
    w = Window.partitionBy(*keys).orderBy("file_date")
    prev = {c: F.lag(c).over(w) for c in value_cols}
    has_prev = F.lag("file_date").over(w).isNotNull()
    changed = F.array_sort(F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in value_cols]),
        lambda x: x.isNotNull()))
    marked = distinct_rows.select(*keys, "file_date", F.when(has_prev, changed).alias("changed"))
    years = races.select(F.col("raceId"), F.col("year").alias("race_year"))
    return (marked.where(F.size("changed") > 0)
            .join(years, "raceId", "left")
            .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                    "file_date", "race_year", "changed"))


def _with_previous_date(snapshots: DataFrame) -> DataFrame:
    """Distinct delivery dates with the date before each one."""
    dates = snapshots.select("file_date").distinct()
    return dates.withColumn("prev_date", F.lag("file_date").over(Window.orderBy("file_date")))


def dimension_changes(snapshots: DataFrame, id_col: str, table_name: str) -> DataFrame:
    """Ids added, removed or changed between consecutive snapshots of one dimension."""
    rows = snapshots.where(F.col(id_col).isNotNull()).dropDuplicates()
    vals = _value_struct(rows, {"file_date"})
    dates = _with_previous_date(rows)
    cur = (rows.select(F.col(id_col).alias("id"), "file_date", vals.alias("v"))
           .join(dates, "file_date").where(F.col("prev_date").isNotNull()))
    nxt = dates.select(F.col("prev_date").alias("file_date"), F.col("file_date").alias("next_date"))
    prev = (rows.select(F.col(id_col).alias("id"), "file_date", vals.alias("pv"))
            .join(nxt, "file_date")
            .select("id", F.col("next_date").alias("file_date"), "pv"))
    both = cur.join(prev, ["id", "file_date"], "full_outer")
    change = (F.when(F.col("pv").isNull(), F.lit("added"))
              .when(F.col("v").isNull(), F.lit("removed"))
              .when(~F.col("v").eqNullSafe(F.col("pv")), F.lit("changed")))
    return (both.select(F.lit(table_name).alias("table_name"), "file_date", "id", change.alias("change"))
            .where(F.col("change").isNotNull()))


def driver_history(drivers: DataFrame) -> DataFrame:
    """Type-2 history from delivered driver snapshots: one row per run of unchanged values."""
    rows = drivers.where(F.col("driverId").isNotNull()).dropDuplicates()
    dates = (rows.select("file_date").distinct()
             .withColumn("idx", F.row_number().over(Window.orderBy("file_date"))))
    vals = _value_struct(rows, {"file_date"})
    indexed = rows.join(dates, "file_date").withColumn("v", vals)
    w = Window.partitionBy("driverId").orderBy("idx")
    starts = ((F.lag("idx").over(w).isNull()) | (F.lag("idx").over(w) != F.col("idx") - 1)
              | ~F.col("v").eqNullSafe(F.lag("v").over(w)))
    run_w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (indexed.withColumn("start", starts.cast("int"))
            .withColumn("run", F.sum("start").over(run_w)))
    versions = (runs.groupBy("driverId", "run")
                .agg(F.min_by("v", "idx").alias("v"), F.min("file_date").alias("valid_from"),
                     F.max("idx").alias("last_idx")))
    following = dates.select((F.col("idx") - 1).alias("last_idx"), F.col("file_date").alias("valid_to"))
    return (versions.join(following, "last_idx", "left")
            .select(F.col("driverId").alias("driver_id"),
                    F.col("v.name.forename").alias("forename"), F.col("v.name.surname").alias("surname"),
                    F.col("v.nationality").alias("nationality"), F.col("v.number").alias("number"),
                    F.col("v.dob").alias("dob"), "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def validate_feed(df: DataFrame, name: str) -> DataFrame:
    """Per delivery of one feed: rows, rows with a NULL key part, repeated rows and repeated keys."""
    keys = list(FEEDS[name].keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    # Dealt by key, equal rows and rows of equal key both meet, so the rows move once.
    distinct_rows = (df.where(F.col("file_date").isNotNull()).repartition("file_date", *keys)
                     .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")))
    per_key = distinct_rows.groupBy("file_date", *keys).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return (per_key.groupBy("file_date")
            .agg(F.sum("_rows").alias("rows"), F.sum(F.when(null_key, F.col("_rows")).otherwise(0)).alias("null_keys"),
                 F.sum(F.col("_rows") - F.col("_distinct")).alias("repeated_rows"),
                 F.count_if(~null_key & (F.col("_distinct") > 1)).alias("repeated_keys"))
            .select(F.lit(name).alias("feed"), "file_date", "rows", "null_keys", "repeated_rows", "repeated_keys"))


def validate_deliveries(feeds: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in LOAD_ORDER:
        if name in feeds:
            part = validate_feed(feeds[name], name)
            out = part if out is None else out.unionByName(part)
    return out
