"""Firmware and battery reports against a brute-force pass over the stored
message log with Python's JSON parser."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from telemetra.plans import messages


def _payloads(base):
    for row in pq.read_table(os.path.join(base, "sensor_messages.parquet")).to_pylist():
        try:
            obj = json.loads(row["value"].decode("utf-8")) if row["value"] is not None else None
        except (ValueError, UnicodeDecodeError):
            obj = None
        yield row["timestamp"].date(), obj if isinstance(obj, dict) else None


def test_battery_levels(spark, sf0001):
    want = defaultdict(list)
    for day, obj in _payloads(sf0001):
        if obj is None:
            continue
        mv = obj.get("battery_mv")
        if isinstance(mv, int) and not isinstance(mv, bool):
            sid = obj.get("sensor_id")
            sid = None if sid is None else (sid if isinstance(sid, str) else json.dumps(sid))
            want[(sid, day)].append(mv)
    got = {(r.sensor_id, r.day): r for r in messages.battery_levels(spark, sf0001).collect()}
    assert set(got) == set(want)
    for key, mvs in want.items():
        r = got[key]
        mean = (Decimal(sum(mvs)) / len(mvs)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert (r.readings, r.min_mv, r.max_mv, r.avg_mv) == (len(mvs), min(mvs), max(mvs), float(mean))


def test_firmware_rollout_counts(spark, sf0001):
    want = defaultdict(int)
    for day, obj in _payloads(sf0001):
        if obj is not None and isinstance(obj.get("fw"), str):
            want[(obj["fw"], day)] += 1
    got = {(r.fw, r.day): r.messages for r in messages.firmware_rollout(spark, sf0001).collect()}
    assert got == dict(want)
    assert not math.isnan(sum(got.values()))
