"""Laws of the queries whose output has no single exact form."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime
from pyspark.sql import functions as F

from telemetra import spec
from telemetra.functions.codec import row_json
from telemetra.plans import  pipeline


def test_encode_decode_round_trip(spark, odd):
    clean = spark.read.parquet(os.path.join(odd, "sensor_clean.parquet")).select(*spec.READING_COLUMNS)
    back = pipeline.decode_messages(pipeline.encode(clean))
    assert back.count() == clean.count()
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    nan = spark.createDataFrame([("s", datetime(2026, 2, 1, 0, 0, 0, 7), float("nan"), None, 1.0, 2.0, " ü ", "x")],
                                spec.READING_SCHEMA)
    row = pipeline.decode_messages(pipeline.encode(nan)).collect()[0]
    assert math.isnan(row.temperature) and row.humidity is None and row.location == " ü "
    assert row.timestamp == datetime(2026, 2, 1, 0, 0, 0, 7)


def test_dead_letter_json(spark):
    df = spark.createDataFrame([("s", datetime(2026, 2, 1, 1, 2, 3, 456000), float("nan"), None, 1.0, 2.0, "l", None,
                                 datetime(2026, 2, 2), 5, 0, "t")], spec.RAW_SCHEMA)
    value = json.loads(df.select(row_json(df.columns)).collect()[0][0])
    assert value["temperature"] == "NaN" and "humidity" not in value and "status" not in value
    assert value["timestamp"].startswith("2026-02-01T01:02:03.456") and value["_kafka_offset"] == 5


def test_ewma_on_stored_readings(spark, sf0001):
    import pyarrow.parquet as pq

    from telemetra.plans.behaviour import ewma_temperature

    got = {(r.sensor_id, r.timestamp): r.ewma for r in ewma_temperature(spark, sf0001).collect()}
    rows = pq.read_table(os.path.join(sf0001, "sensor_clean.parquet")).to_pylist()
    assert len(got) == len(rows)
    state = {}
    for r in sorted(rows, key=lambda r: (r["sensor_id"], r["timestamp"])):
        x, key = r["temperature"], r["sensor_id"]
        if x is not None and not math.isnan(x):
            state[key] = x if key not in state else 0.2 * x + 0.8 * state[key]
        g = got[(key, r["timestamp"].replace(tzinfo=None))]
        if key not in state:
            assert g is None
        else:
            assert abs(g - state[key]) <= 1e-9 * max(1.0, abs(state[key]))


def test_out_of_order_brute_force(spark, sf001):
    from telemetra.functions.codec import decode_reading
    from telemetra.plans import messages

    decoded = spark.read.parquet(os.path.join(sf001, "sensor_messages.parquet")).select(
        "partition", "offset", "timestamp", decode_reading("value").alias("r")
    ).select("partition", "offset", "timestamp", "r.sensor_id", F.col("r.timestamp").alias("event"))
    rows = [r for r in decoded.collect() if r.sensor_id is not None and r.event is not None]
    best, want = {}, {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        prior = best.get(r.sensor_id)
        if prior is not None and prior > r.event:
            want[(r.partition, r.offset)] = prior
        best[r.sensor_id] = r.event if prior is None else max(prior, r.event)
    got = {(r.partition, r.offset): r.max_prior_event_time
           for r in messages.out_of_order_arrivals(spark, sf001, heavy_rows=20).collect()}
    assert got == want
