"""Tables that change in one step: readers see the last version that was published, whole.

A version is a folder of its own. It becomes current by one record, a single
small file that appears at once or not at all, so a writer that stops halfway
leaves the earlier version readable. One writer at a time is assumed, as a stream
is. Earlier versions stay where they are and can still be read by number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from treeline.sources.tables import read_if_present

PUBLISHED_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def published_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all published versions, ascending."""
    return sorted({r.version for r in read_if_present(spark, f"{path}/published", PUBLISHED_SCHEMA).collect()})


def read_version(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The current or an earlier version; no rows before the first."""
    versions = published_versions(spark, path)
    if version is None and not versions:
        return spark.createDataFrame([], schema)
    if version is not None and version not in versions:
        raise ValueError(f"version {version} of {path} is not published")
    return spark.read.schema(schema).parquet(f"{path}/version={versions[-1] if version is None else version}")


def publish(table: DataFrame, path: str, version: int) -> None:
    """Store a table as a new version and make it current. A version that is published already stays as it is."""
    spark = table.sparkSession
    if version in published_versions(spark, path):
        return
    table.write.mode("overwrite").parquet(f"{path}/version={version}")
    spark.createDataFrame([(version,)], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/published")


def upsert(changes: DataFrame, path: str, version: int, keys: list[str]) -> None:
    """Publish the current version with the rows of ``changes`` in place of those that agree in ``keys``, which are never null.

    The changes are stored beside the versions first, so they are computed once.
    """
    spark = changes.sparkSession
    changes.write.mode("overwrite").parquet(f"{path}/changes={version}")
    stored = spark.read.schema(changes.schema).parquet(f"{path}/changes={version}")
    kept = read_version(spark, path, changes.schema).join(stored.select(*keys), keys, "left_anti")
    publish(kept.unionByName(stored), path, version)
