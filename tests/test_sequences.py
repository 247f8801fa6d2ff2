"""Bucketed sequence operators against a brute-force ordering in pandas.

The made-up series has one hot key spanning many hour buckets, empty
buckets between readings and keys with a single reading.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

import pytest

from telemetra.operators.sequences import TIME_BUCKET, hour_bucket, running_max, with_previous, with_time_bucket
from telemetra.plans.behaviour import ewma, sessions

T0 = datetime(2026, 2, 1)


def _series(seed=3):
    rng = random.Random(seed)
    rows = []
    for key, n in [("hot", 600), ("a", 40), ("b", 1), ("c", 25)]:
        t = T0
        for _ in range(n):
            t += timedelta(seconds=rng.choice([5, 30, 200, 400, 3700, 9000]))
            temp = rng.choice([None, float("nan"), 20.0, 20.0, 21.5, -3.0])
            rows.append((key, t, temp, rng.choice(["active", "offline", None])))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "sensor_id string, timestamp timestamp, temperature double, status string")


@pytest.mark.parametrize("heavy_rows", [None, 3])
def test_with_previous(spark, heavy_rows):
    rows = _series()
    df = _df(spark, rows)
    if heavy_rows is None:
        bucket = hour_bucket("timestamp")
    else:
        df, bucket = with_time_bucket(df, ["sensor_id"], "timestamp", heavy_rows), F.col(TIME_BUCKET)
    got = with_previous(df, ["sensor_id"], ["timestamp"], ["timestamp", "status"], bucket)
    got = {(r.sensor_id, r.timestamp): (r.prev_timestamp, r.prev_status) for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "x", "s"]).sort_values(["k", "t"])
    for k, g in pdf.groupby("k"):
        prev_t, prev_s = None, None
        for t, s in zip(g["t"], g["s"]):
            assert got[(k, t.to_pydatetime())] == (prev_t, prev_s)
            prev_t, prev_s = t.to_pydatetime(), s


def test_running_max_exclusive(spark):
    rows = _series(4)
    df = _df(spark, rows).withColumn("v", F.unix_micros("timestamp") % 1000)
    got = running_max(df, ["sensor_id"], ["timestamp"], F.col("v"), hour_bucket("timestamp"), "m", inclusive=False)
    got = {(r.sensor_id, r.timestamp): r.m for r in got.collect()}
    for k in {r[0] for r in rows}:
        seq = sorted((t, (int(t.timestamp() * 1e6)) % 1000) for kk, t, _, _ in rows if kk == k)
        best = None
        for t, v in seq:
            assert got[(k, t)] == best
            best = v if best is None else max(best, v)


@pytest.mark.parametrize("heavy_rows", [2_000_000, 3])
def test_sessions_brute_force(spark, heavy_rows):
    rows = _series(5) + [("hot", T0 + timedelta(seconds=i // 3, milliseconds=i), None, "active") for i in range(60)]
    got = sorted((r.sensor_id, r.session_start, r.readings)
                 for r in sessions(_df(spark, rows), heavy_rows=heavy_rows).collect())
    want = []
    for k in sorted({r[0] for r in rows}):
        ts = sorted(t for kk, t, _, _ in rows if kk == k)
        start, n = ts[0], 0
        for i, t in enumerate(ts):
            if i and (t - ts[i - 1]) >= timedelta(minutes=5):
                want.append((k, start, n))
                start, n = t, 0
            n += 1
        want.append((k, start, n))
    assert got == sorted(want)


def _dense(seed=8):
    """Several readings a minute, NaN runs longer than a chunk, a late start."""
    rng = random.Random(seed)
    rows, t = [], T0
    for i in range(900):
        t += timedelta(seconds=rng.choice([1, 7, 20, 45]))
        nan_run = 300 <= i < 330 or i < 12
        temp = float("nan") if nan_run else rng.choice([None, 20.0, 21.5, -3.0, 18.25])
        rows.append(("dense", t, temp, "active"))
    return rows


@pytest.mark.parametrize("seed", [6, 10, 11])
def test_ewma_brute_force(spark, seed):
    _check_ewma(spark, _series(seed), None)


def test_ewma_many_chunks_per_hour(spark):
    _check_ewma(spark, _dense() + _series(9), 7)


def test_ewma_heavy_hours(spark):
    _check_ewma(spark, _dense() + _series(10), 5, heavy_rows=50)


def _check_ewma(spark, rows, chunk_rows, heavy_rows=None):
    options = {k: v for k, v in (("chunk_rows", chunk_rows), ("heavy_rows", heavy_rows)) if v is not None}
    out = ewma(_df(spark, rows), **options)
    got = {(r.sensor_id, r.timestamp): r.ewma for r in out.collect()}
    assert len(got) == len(rows)
    for k in {r[0] for r in rows}:
        e = None
        for t, x in sorted((t, x) for kk, t, x, _ in rows if kk == k):
            if x is not None and x == x:
                e = x if e is None else 0.2 * x + 0.8 * e
            if e is None:
                assert got[(k, t)] is None
            else:
                assert abs(got[(k, t)] - e) <= 1e-9 * max(1.0, abs(e))


@pytest.mark.parametrize("alpha", [0.001, 0.6, 0.95])
def test_ewma_of_other_weights(spark, alpha):
    start = datetime(2026, 2, 3)
    rows = [("s", start + timedelta(seconds=k), 20.0 + (k * 7 % 13)) for k in range(1500)]
    out = ewma(spark.createDataFrame(rows, "sensor_id string, timestamp timestamp, temperature double"), alpha=alpha, chunk_rows=5 if alpha < 0.1 else 1000)
    got = {r.timestamp: r.ewma for r in out.collect()}
    value = None
    for _, at, t in rows:
        value = t if value is None else alpha * t + (1 - alpha) * value
        assert got[at] == pytest.approx(value, rel=1e-9)
