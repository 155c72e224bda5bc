"""Results as a star schema for dashboards.

Each dimension table holds every version of its rows that any snapshot delivered.  A result points to the versions of
its own delivery, so a later rename leaves it as it was.  The key of a version is a hash of its values: it stays the same
when the tables are published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.scalars import full_name
from paddock.jobs.common import CURRENT_SQL
from paddock.jobs.ingest import fresh_layer
from paddock.operators.current import current_feed
from paddock.operators.tables import Layer
from paddock.sources.feeds import DIMENSIONS, feed
from paddock.sources.landing import read_feed

#: Key of the row that each dimension has for ids that are missing or in no snapshot.
UNKNOWN = "unknown"


def with_versions(snapshots: DataFrame, id_column: str) -> DataFrame:
    """Rows of all snapshots with the key of their version; rows without an id are left out."""
    values = [c for c in snapshots.columns if c != "file_date"]
    return snapshots.where(F.col(id_column).isNotNull()).withColumn("version", F.sha2(F.to_json(F.struct(*values)), 256))


def dimension(versions: DataFrame) -> DataFrame:
    """Each version once, and the unknown row."""
    unknown = versions.sparkSession.createDataFrame([(UNKNOWN,)], "version string")
    return versions.drop("file_date").dropDuplicates(["version"]).unionByName(unknown, allowMissingColumns=True)


def results_with_versions(results: DataFrame, versions: dict[str, DataFrame]) -> DataFrame:
    """Results with the keys of the race, its circuit, the driver and the team in the snapshot of their delivery."""
    races = versions["races"].groupBy("file_date", "raceId").agg(F.min(F.struct("version", "circuitId")).alias("race"))
    out = results.join(races, ["file_date", "raceId"], "left").select(*results.columns, F.col("race.version").alias("races_version"), "race.circuitId")
    for name in ("circuits", "drivers", "constructors"):
        keys = ["file_date", *feed(name).keys]
        out = out.join(versions[name].groupBy(*keys).agg(F.min("version").alias(f"{name}_version")), keys, "left")
    return out.select(*results.columns, *[F.coalesce(f"{n}_version", F.lit(UNKNOWN)).alias(f"{n}_version") for n in DIMENSIONS])


def publish(spark: SparkSession, source_dir: str, layer: Layer) -> None:
    """Write the four dimension tables and the fact table, replacing those of an earlier run."""
    versions = {name: with_versions(read_feed(spark, source_dir, name), feed(name).keys[0]) for name in DIMENSIONS}
    for name, rows in versions.items():
        layer.save(dimension(rows), f"dim_{name}")
    layer.save(results_with_versions(current_feed(spark, source_dir, "results", processed=False), versions), "fact_results")


def read_star(layer: Layer) -> DataFrame:
    """One row per result with what its dimension rows say."""
    f = layer.read("fact_results").alias("results")
    for name in DIMENSIONS:
        f = f.join(layer.read(f"dim_{name}").alias(name), F.col(f"results.{name}_version") == F.col(f"{name}.version"))
    return f.select(
        F.col("results.resultId").alias("result_id"), F.col("results.raceId").alias("race_id"), F.col("races.year").alias("race_year"),
        F.col("races.name").alias("race_name"), F.col("circuits.name").alias("circuit_name"),
        full_name(F.col("drivers.name.forename"), F.col("drivers.name.surname")).alias("driver_name"),
        F.col("drivers.nationality").alias("driver_nationality"), F.col("constructors.name").alias("team"),
        "results.grid", "results.position", "results.points", "results.file_date")


def publish_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star schema into a new layer and read the results through it."""
    layer = fresh_layer(spark, "star")
    publish(spark, source_dir, layer)
    return read_star(layer)


PUBLISH_STAR_SCHEMA_SQL = f"""
WITH {CURRENT_SQL}
SELECT r.resultId AS result_id, r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name, c.name AS circuit_name,
       d.name.forename || ' ' || d.name.surname AS driver_name, d.nationality AS driver_nationality, k.name AS team,
       r.grid, r.position, r.points, r.file_date
FROM cur_results r
LEFT JOIN (SELECT DISTINCT * FROM races) ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
LEFT JOIN (SELECT DISTINCT * FROM circuits) c ON c.circuitId = ra.circuitId AND c.file_date = r.file_date
LEFT JOIN (SELECT DISTINCT * FROM drivers) d ON d.driverId = r.driverId AND d.file_date = r.file_date
LEFT JOIN (SELECT DISTINCT * FROM constructors) k ON k.constructorId = r.constructorId AND k.file_date = r.file_date
"""
