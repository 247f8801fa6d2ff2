"""Catalog tables over stored layers: compaction and a schema that grows."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from telemetra import spec
from telemetra.plans.pipeline import widen
from telemetra.sources.tables import read_table

DAY = "event_date"


def test_widening_keeps_old_files(spark, tmp_path):
    old = spark.createDataFrame([("old", datetime(2026, 2, 3))], "sensor_id string, timestamp timestamp")
    for field in spec.RAW_SCHEMA:
        if field.name not in old.columns:
            old = old.withColumn(field.name, F.lit(None).cast(field.dataType))
    name = f"raw_{uuid.uuid4().hex[:8]}"
    old.select(*spec.RAW_COLUMNS).write.option("path", str(tmp_path / "raw")).saveAsTable(name)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "raw").glob("*.parquet")}
    # Made-up payloads: firmware counts only as text of the reading itself.
    payloads = ['{"sensor_id":"a","fw":"1.2","battery_mv":3100}', '{"sensor_id":"b","fw":12,"diag":{"fw":"x"},"temperature":NaN}']
    messages = spark.createDataFrame([(p.encode(), "t", 0, k) for k, p in enumerate(payloads)], "value binary, topic string, partition int, offset long")
    for times in (1, 2):
        widen(name, messages)
        rows = spark.table(name).collect()
        assert sorted((r.sensor_id, r.fw, r.battery_mv) for r in rows) == sorted([("a", "1.2", 3100), ("b", None, None)] * times + [("old", None, None)], key=lambda x: x[0])
    assert spark.table(name).columns == [*spec.RAW_COLUMNS, "battery_mv", "fw"]
    assert {f: f.stat().st_mtime_ns for f in before} == before
    spark.sql(f"DROP TABLE {name}")
