"""Models on small made-up tables: odd input has a defined result."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from telemetra import spec
from telemetra.plans.dashboard import metrics_gap_fill
from telemetra.sources.tables import read_table

T0 = datetime(2026, 2, 12, 23, 50)


def made_up_readings(spark, status):
    rows = [("s", T0 + timedelta(minutes=k), 20.0, 50.0, 1000.0, 7.0, "x", status, T0, "k") for k in range(20)]
    return spark.createDataFrame(rows, spec.CLEAN_SCHEMA)


def test_gaps_between_extreme_values(spark, tmp_path):
    ends = {"a": (1e30, 3e30), "b": (float("inf"), 1.0), "c": (1.0, float("inf")), "d": (1.0, 2.0), "e": (None, 1.0), "f": (float("nan"), 1.0)}
    rows = [(T0 + timedelta(minutes=2 * k), T0, s, "x", t, 0.0, 0.0, 1.0, 0.0, 0.0, 1, 1, 0, 0, T0) for s, pair in ends.items() for k, t in enumerate(pair)]
    spark.createDataFrame(rows, spec.METRIC_SCHEMA).write.parquet(f"{tmp_path}/sensor_metrics.parquet")
    found = {x.sensor_id: x.avg_temperature for x in metrics_gap_fill(spark, str(tmp_path)).select("sensor_id", F.col("avg_temperature")).collect()}
    assert str(found.pop("b")) == "nan"
    assert found == {"a": 2e30, "c": float("inf"), "d": 1.5, "e": None, "f": None}
