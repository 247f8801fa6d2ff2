"""Layer jobs on small made-up readings: dedup, dead letters, retries,
upserts, replay and incremental refresh."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta

import pytest
from telemetra.plans.pipeline import aggregate, replay

T0 = datetime(2026, 2, 10, 12, 0)
RAW = ("sensor_id string, timestamp timestamp, temperature double, humidity double, pressure double, ph double, "
       "location string, status string, _ingested_at timestamp, _kafka_offset bigint, _kafka_partition int, "
       "_kafka_topic string")


def raw_row(sensor="s1", t=T0, temp=20.0, hum=50.0, offset=1, partition=0, loc="site-0", status="active"):
    return (sensor, t, temp, hum, 1000.0, 7.0, loc, status, T0 + timedelta(hours=1), offset, partition, "readings")


def _folder():
    return tempfile.mkdtemp(prefix="telemetra-pipeline-")


def _metrics_rows(spark, rows):
    schema = ("sensor_id string, timestamp timestamp, temperature double, humidity double, pressure double, "
              "ph double, location string, status string")
    return spark.createDataFrame(rows, schema)


def test_register_views(spark, sf0001):
    from telemetra.sources.tables import register_views

    names = register_views(spark, sf0001)
    assert "sensor_metrics" in names
    assert spark.sql("SELECT count(*) FROM sensor_metrics").collect()[0][0] > 0
