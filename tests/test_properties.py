"""Property checks with generated made-up readings: the quality split keeps
every row, the rule codes agree with it, and exact means equal Decimal
arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from telemetra.functions.numeric import mean_parts, mean_result
from telemetra.functions.rules import failed_rules, passes

measure = st.one_of(st.none(), st.just(float("nan")), st.integers(-20000, 120000).map(lambda c: c / 100))
reading = st.tuples(st.sampled_from(["s1", "", None]), st.booleans(), measure, measure, measure)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=30))
def test_split_and_codes_agree(spark, rows):
    data = [(s, "2026-02-10 00:00:00" if has_ts else None, h, p, ph) for s, has_ts, h, p, ph in rows]
    df = spark.createDataFrame(data, "sensor_id string, timestamp string, humidity double, pressure double, ph double")
    df = df.withColumn("timestamp", df["timestamp"].cast("timestamp"))
    got = df.select(passes().alias("ok"), failed_rules().alias("codes")).collect()
    assert len(got) == len(rows)
    assert all(r.ok == (len(r.codes) == 0) for r in got)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=40))
def test_mean_matches_decimal(spark, cents):
    df = spark.createDataFrame([(c / 100,) for c in cents], "x double")
    got = df.agg(*mean_parts("x", "m")).select(mean_result("m")).collect()[0][0]
    want = (Decimal(sum(cents)) / Decimal(100 * len(cents))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == float(want)
