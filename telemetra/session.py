"""Session settings and the shared work area for written layers.

Jobs write their layers, checkpoints and dead letters below the shared folder
the cluster names in ``spark.checkpoint.dir``. Only a local session without
that setting gets a fresh temporary folder, so tests and laptops work while a
cluster never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Event days, minutes and key text are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up if a local session lacks one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="telemetra-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/telemetra/{name}-{uuid.uuid4().hex[:12]}"


# Folders that ``stage`` has written since the innermost ``scratch`` began.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Removes at its end what ``stage`` wrote within it, but for what it was told to keep.
    DataFrames that read the removed copies can't be used afterwards."""
    made: list[str] = []
    outer = _scratch.set(made)
    try:
        yield
    finally:
        _scratch.reset(outer)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Writes ``df`` once as Parquet below the shared folder and returns the
    written copy. Cuts lineage like a reliable checkpoint, but computes the
    plan a single time and keeps columnar statistics for the next stage.
    The copy stays unless it is written within ``scratch`` without ``keep``."""
    path = work_dir(df.sparkSession, f"stage-{name}")
    if (made := _scratch.get()) is not None and not keep:
        made.append(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robins an under-split input over the available cores before
    CPU-heavy per-row work (JSON parsing). A large table read from many files
    already has more partitions than cores and is returned unchanged, so no
    shuffle is added at scale."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def prepare(spark: SparkSession) -> None:
    """Settings every job relies on: UTC days and keys, and adaptive
    execution (runtime broadcast decisions, skew splitting, partition
    coalescing). Partition overwrite stays a per-write option."""
    use_utc(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
