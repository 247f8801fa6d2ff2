"""Reading the stored layers and message logs.

Each layer is read with its declared schema, never inferred, so a missing
column reads as NULL and a file with extra columns still fits the layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra import spec

# Stored tables of a deployment, by name, with the schema they are read under.
LAYER_SCHEMAS = {
    "sensor_messages": spec.MESSAGE_SCHEMA,
    "sensor_raw": spec.RAW_SCHEMA,
    "sensor_clean": spec.CLEAN_SCHEMA,
    "sensor_metrics": spec.METRIC_SCHEMA,
    "dead_letters": spec.struct(
        (("value", spec.T.BinaryType()),) + spec.MESSAGE_FIELDS[2:]
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of a stored table below a base folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch scan of a stored table under its declared schema."""
    return spark.read.schema(LAYER_SCHEMAS[name]).parquet(table_path(base, name))


def stream_path(spark: SparkSession, base: str, name: str) -> str:
    """Where a stream finds a stored table, whether it is one file or a folder of files.

    A streaming source takes a single file only through a pattern. A pattern that matches
    nothing gives an empty stream, so a missing table fails here."""
    read_table(spark, base, name)
    return f"{base.rstrip('/')}/{name}[.]parquet"


def register_views(spark: SparkSession, base: str, names=tuple(LAYER_SCHEMAS)) -> list[str]:
    """Registers each stored table below ``base`` as a temporary view under
    its name, so dashboards and ad-hoc checks can use ``spark.sql``."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
    return list(names)
