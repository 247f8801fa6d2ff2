"""How stored layers are laid out in files."""

from __future__ import annotations

from pyspark.sql import functions as F

from telemetra.plans.pipeline import write_hourly


def test_many_tasks_write_few_files(spark, tmp_path):
    minutes = spark.range(0, 6000, 1, 32).select(F.timestamp_seconds(1_770_000_000 + F.col("id") * 60).alias("timestamp"), "id")
    assert write_hourly(minutes, str(tmp_path / "hours")).count() == 6000
    folders = {f.parent for f in tmp_path.rglob("*.parquet")}
    assert len(folders) >= 100
    assert len(list(tmp_path.rglob("*.parquet"))) <= 1.2 * len(folders)
