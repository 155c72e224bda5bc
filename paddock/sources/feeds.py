"""Declarative definitions of the eight delivered feeds.

Each feed has a declared schema (schemas are never inferred on the load path), its natural key,
the raw text format it is delivered in, and the projection that turns delivered columns into the
snake-case processed table.  Dimensions arrive as a full snapshot in every delivery; facts arrive
as increments and are upserted on their key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType)

from paddock.functions.scalars import event_timestamp, full_name
from paddock.operators.tables import id_range

DIMENSION = "dimension"
FACT = "fact"


@dataclass(frozen=True)
class Feed:
    name: str
    kind: str
    ddl: str                      # delivered columns, in delivered order, without file_date
    keys: tuple[str, ...]         # natural key, delivered names
    processed_keys: tuple[str, ...]
    raw_format: str               # csv | json
    raw_path: str                 # file or folder name inside a delivery folder
    header: bool = False
    multiline: bool = False
    partition_by: str | None = None
    processed: tuple[tuple[str, str], ...] = field(default_factory=tuple)  # (output, delivered expr)

    @property
    def schema(self) -> StructType:
        return _schema(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def processed_columns(self) -> list[str]:
        return [out for out, _ in self.processed]

    def to_processed(self, df: DataFrame) -> DataFrame:
        """Rename and reshape delivered columns into processed columns, keeping file_date."""
        cols = [_processed_expr(self.name, out, src).alias(out) for out, src in self.processed]
        if "file_date" in df.columns:
            cols.append(F.col("file_date"))
        return df.select(*cols)


_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DOUBLE": DoubleType(),
    "FLOAT": FloatType(), "DATE": DateType(),
}
_NAME = StructType([StructField("forename", StringType()), StructField("surname", StringType())])


def _schema(ddl: str) -> StructType:
    """Schema of a feed's column list; the only nested type is the driver's name struct."""
    fields = []
    for part in ddl.replace("STRUCT<forename: STRING, surname: STRING>", "NAME").split(","):
        col, typ = part.split()
        fields.append(StructField(col, _NAME if typ == "NAME" else _TYPES[typ]))
    return StructType(fields)


def _processed_expr(feed: str, out: str, src: str) -> Column:
    if feed == "drivers" and out == "name":
        return full_name(F.col("name.forename"), F.col("name.surname"))
    if feed == "races" and out == "race_timestamp":
        return event_timestamp(F.col("date"), F.col("time"))
    return F.col(src)


FEEDS: dict[str, Feed] = {
    "circuits": Feed(
        name="circuits", kind=DIMENSION,
        ddl="circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
            "lat DOUBLE, lng DOUBLE, alt DOUBLE, url STRING",
        keys=("circuitId",), processed_keys=("circuit_id",),
        raw_format="csv", raw_path="circuits.csv", header=True,
        processed=(("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), ("name", "name"),
                   ("location", "location"), ("country", "country"), ("latitude", "lat"),
                   ("longitude", "lng"), ("altitude", "alt")),
    ),
    "races": Feed(
        name="races", kind=DIMENSION,
        ddl="raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
            "time STRING, url STRING",
        keys=("raceId",), processed_keys=("race_id",),
        raw_format="csv", raw_path="races.csv", header=True, partition_by="race_year",
        processed=(("race_id", "raceId"), ("race_year", "year"), ("round", "round"),
                   ("circuit_id", "circuitId"), ("name", "name"), ("race_timestamp", "")),
    ),
    "constructors": Feed(
        name="constructors", kind=DIMENSION,
        ddl="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
        keys=("constructorId",), processed_keys=("constructor_id",),
        raw_format="json", raw_path="constructors.json",
        processed=(("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
                   ("name", "name"), ("nationality", "nationality")),
    ),
    "drivers": Feed(
        name="drivers", kind=DIMENSION,
        ddl="driverId BIGINT, driverRef STRING, number INT, code STRING, "
            "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
        keys=("driverId",), processed_keys=("driver_id",),
        raw_format="json", raw_path="drivers.json",
        processed=(("driver_id", "driverId"), ("driver_ref", "driverRef"), ("number", "number"),
                   ("code", "code"), ("name", ""), ("dob", "dob"), ("nationality", "nationality")),
    ),
    "results": Feed(
        name="results", kind=FACT,
        ddl="resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
            "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
            "fastestLapSpeed FLOAT, statusId STRING",
        keys=("resultId", "raceId"), processed_keys=("result_id", "race_id"),
        raw_format="json", raw_path="results.json", partition_by=id_range("race_id"),
        processed=(("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
                   ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
                   ("position", "position"), ("position_text", "positionText"),
                   ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
                   ("time", "time"), ("milliseconds", "milliseconds"), ("fastest_lap", "fastestLap"),
                   ("rank", "rank"), ("fastest_lap_time", "fastestLapTime"),
                   ("fastest_lap_speed", "fastestLapSpeed")),
    ),
    "pit_stops": Feed(
        name="pit_stops", kind=FACT,
        ddl="raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
            "milliseconds INT",
        keys=("raceId", "driverId", "stop"), processed_keys=("race_id", "driver_id", "stop"),
        raw_format="json", raw_path="pit_stops.json", multiline=True, partition_by=id_range("race_id"),
        processed=(("race_id", "raceId"), ("driver_id", "driverId"), ("stop", "stop"), ("lap", "lap"),
                   ("time", "time"), ("duration", "duration"), ("milliseconds", "milliseconds")),
    ),
    "lap_times": Feed(
        name="lap_times", kind=FACT,
        ddl="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
        keys=("raceId", "driverId", "lap"), processed_keys=("race_id", "driver_id", "lap"),
        raw_format="csv", raw_path="lap_times", partition_by=id_range("race_id"),
        processed=(("race_id", "raceId"), ("driver_id", "driverId"), ("lap", "lap"),
                   ("position", "position"), ("time", "time"), ("milliseconds", "milliseconds")),
    ),
    "qualifying": Feed(
        name="qualifying", kind=FACT,
        ddl="qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "position INT, q1 STRING, q2 STRING, q3 STRING",
        keys=("qualifyId", "raceId"), processed_keys=("qualify_id", "race_id"),
        raw_format="json", raw_path="qualifying", multiline=True, partition_by=id_range("race_id"),
        processed=(("qualify_id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
                   ("constructor_id", "constructorId"), ("number", "number"),
                   ("position", "position"), ("q1", "q1"), ("q2", "q2"), ("q3", "q3")),
    ),
}

# Load order of a delivery: dimensions before facts.
LOAD_ORDER = ("circuits", "races", "constructors", "drivers",
              "results", "pit_stops", "lap_times", "qualifying")

DIMENSIONS = tuple(n for n in LOAD_ORDER if FEEDS[n].kind == DIMENSION)
FACTS = tuple(n for n in LOAD_ORDER if FEEDS[n].kind == FACT)


def feed(name: str) -> Feed:
    return FEEDS[name]
