"""Layers that are replaced together.

A release names the folder of each layer. It is stored as one small file, which appears
whole or not at all, so readers see all layers of one release or all of the one before.
Folders of earlier releases stay readable until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCHEMA = "release int, folders map<string, string>"


def _releases(root: str) -> str:
    return f"{root}/releases"


def publish(spark: SparkSession, root: str, folders: dict[str, str]) -> int:
    """Puts a release of these folders in place below ``root`` and returns its number."""
    number = 1 + max(history(spark, root), default=0)
    spark.createDataFrame([(number, folders)], SCHEMA).coalesce(1).write.mode("append").parquet(_releases(root))
    return number


def history(spark: SparkSession, root: str) -> dict[int, dict[str, str]]:
    """The folders of each release so far."""
    spark.createDataFrame([], SCHEMA).write.mode("append").parquet(_releases(root))
    return {x["release"]: x["folders"] for x in spark.read.schema(SCHEMA).parquet(_releases(root)).collect()}


def current(spark: SparkSession, root: str) -> dict[str, str]:
    """The folders of the last release; none if there is no release yet."""
    found = history(spark, root)
    return found[max(found)] if found else {}
