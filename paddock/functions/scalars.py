"""Scalar column functions, all built from Spark's JVM-side functions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CLOCK = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_LAP = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, a space, surname; NULL when either part is NULL.  Characters are kept exactly."""
    return F.concat(forename, F.lit(" "), surname)


def event_timestamp(day: Column, clock: Column) -> Column:
    """A date plus an ``HH:mm:ss`` start time, as a UTC timestamp.

    Anything other than exactly two-digit hours, minutes and seconds within range (the missing
    marker, ``25:00:00``, ``14:00``, a leading space, empty text) gives NULL instead of failing.
    """
    hh = F.regexp_extract(clock, _CLOCK, 1)
    mm = F.regexp_extract(clock, _CLOCK, 2)
    ss = F.regexp_extract(clock, _CLOCK, 3)
    well_formed = clock.rlike(_CLOCK) & (mm.cast("int") < 60) & (ss.cast("int") < 60)
    return F.when(
        well_formed,
        F.try_make_timestamp(F.year(day), F.month(day), F.dayofmonth(day),
                             hh.cast("int"), mm.cast("int"), ss.cast("int"), F.lit("UTC")),
    )


def lap_time_ms(text: Column) -> Column:
    """``M:ss.SSS`` lap-time text to milliseconds; any other text (or NULL) gives NULL."""
    minutes = F.regexp_extract(text, _LAP, 1).try_cast("bigint")
    seconds = F.regexp_extract(text, _LAP, 2).cast("bigint")
    thousandths = F.regexp_extract(text, _LAP, 3).cast("bigint")
    total = F.try_add(F.try_multiply(minutes, F.lit(60000)), seconds * 1000 + thousandths)
    return F.when(text.rlike(_LAP), total.try_cast("int"))


def position_score(position: Column, base: int = 11) -> Column:
    """Era-neutral score of a finishing place: ``base - position``."""
    return F.lit(base) - position


def modern_points(position: Column) -> Column:
    """Points of the modern table for places 1 to 10, 0 otherwise (NULL place scores 0)."""
    # Points for finishing places 1 to 10 under the modern scoring table.
    table = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]
    expr = F.lit(0)
    for place in range(len(table), 0, -1):
        expr = F.when(position == place, F.lit(table[place - 1])).otherwise(expr)
    return F.coalesce(expr, F.lit(0))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to a target schema, the casts a typed write would imply."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
