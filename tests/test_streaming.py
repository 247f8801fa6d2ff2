"""Streaming jobs against their batch replays on small made-up deliveries."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from telemetra.plans.streams import stream_window_metrics, valid_messages
from telemetra.sources.tables import read_table
from telemetra.streaming.watermark import (
     replay_metrics,
)
from tests.compare import spark_rows

T0 = datetime(2026, 2, 10)
# Event times (minute, second) of three deliveries, one drain run each.
DELIVERIES = [[(0, 10), (6, 10), (10, 0)], [(0, 20), (6, 20)], [(30, 0)]]


def _rows(delivery):
    return [("s", T0 + timedelta(minutes=m, seconds=s), 20.0, 50.0, 1000.0, 7.0, "x", "active") for m, s in delivery]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_log_as_a_stream_matches_the_replay(spark, data_root, tmp_path, scale):
    """Also when the log arrives in several files, one a trigger."""
    base = os.path.join(data_root, scale)
    # Clock faults lift the watermark for good, so one log is read without them.
    log = read_table(spark, base, "sensor_messages")
    if scale == "odd":
        log = log.where(~F.col("value").cast("string").contains("2099-"))
        log.repartitionByRange(5, "timestamp").write.parquet(f"{tmp_path}/sensor_messages.parquet")
        base = str(tmp_path)
    rows = valid_messages(log, 300)
    order = [F.col(c) for c in ("_trigger", "_arrival", "_partition", "_offset")]
    expected = spark_rows(replay_metrics(rows, "_trigger", delay_s=300, order=order))
    assert spark_rows(stream_window_metrics(spark, base)) == expected and expected
