"""The cleanse job against a row-by-row restatement in pandas on the stored
sf0.001 tables."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pyarrow.parquet as pq

from telemetra.plans import pipeline

BOUNDS = {"humidity": (0, 100), "pressure": (800, 1100), "ph": (0, 14)}


def _valid(row) -> bool:
    if row["sensor_id"] is None or row["timestamp"] is None:
        return False
    for col, (lo, hi) in BOUNDS.items():
        v = row[col]
        if v is None or (isinstance(v, float) and math.isnan(v)) or not (lo <= v <= hi):
            return False
    return True


def _order(row):
    def nl(v):
        return (1, 0) if v is None else (0, v)
    return (nl(row["_kafka_partition"]), nl(row["_kafka_offset"]), pd.Timestamp(row["_ingested_at"]).value)


def test_cleanse_matches_brute_force(spark, sf0001):
    raw = pq.read_table(os.path.join(sf0001, "sensor_raw.parquet")).to_pylist()
    clean = pd.read_parquet(os.path.join(sf0001, "sensor_clean.parquet"))
    stored = {(s, pd.Timestamp(t).value) for s, t in zip(clean.sensor_id, clean.timestamp)}
    best = {}
    rejected = 0
    for row in raw:
        if not _valid(row):
            rejected += 1
            continue
        key = (row["sensor_id"], pd.Timestamp(row["timestamp"]).value)
        if key not in best or _order(row) < _order(best[key]):
            best[key] = row
    want = {k: r for k, r in best.items() if k not in stored}

    added, letters = pipeline.cleanse_run(spark, sf0001)
    got = {(r.sensor_id, pd.Timestamp(r.timestamp).value): r for r in added.collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        w = want[key]
        assert r.location == w["location"] and r.status == w["status"]
        for col in ("temperature", "humidity", "pressure", "ph"):
            a, b = getattr(r, col), w[col]
            assert (a is None and b is None) or (a is not None and b is not None and (a == b or (a != a and b != b)))
        assert r._dedup_key.startswith(r.sensor_id + "|")
    values = [json.loads(v.value) for v in letters.collect()]
    assert len(values) == rejected
    assert all("_ingested_at" in v for v in values)
