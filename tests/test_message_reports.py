"""Reports over the message log against plain Python over the decoded readings."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from telemetra.functions.codec import decode_reading
from telemetra.plans import messages
from telemetra.sources.tables import read_table


def readings(spark, base):
    log = read_table(spark, base, "sensor_messages")
    return log.select("partition", "offset", "timestamp", F.col("key").cast("string").alias("key"), decode_reading("value").alias("r")).orderBy("timestamp", "partition", "offset").collect()


def test_top_sensors_and_their_share(spark, sf001):
    counts = Counter(x.r.sensor_id for x in readings(spark, sf001) if x.r and x.r.sensor_id is not None)
    best = sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:20]
    found = messages.top_reporting_sensors(spark, sf001).orderBy("rank").collect()
    assert [tuple(x) for x in found] == [(k, s, n, n / counts.total()) for k, (s, n) in enumerate(best, 1)]


def test_keys_that_name_another_sensor(spark, sf001):
    expected = {(x.partition, x.offset) for x in readings(spark, sf001) if x.key is not None and x.r and x.r.sensor_id is not None and x.key != x.r.sensor_id}
    found = messages.key_payload_mismatch(spark, sf001).collect()
    assert {(x.partition, x.offset) for x in found} == expected and len(found) == len(expected) > 0
