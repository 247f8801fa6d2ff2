"""Column functions on small made-up rows: decoding, rules, rounding, contract codes."""

from __future__ import annotations

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal


from telemetra.functions.codec import decode_reading, is_decodable, with_contract_violations
from telemetra.functions.numeric import mean_parts, mean_result, percent
from telemetra.functions.rules import failed_rules, passes

# A well-formed reading, made up for the test; each case below changes one
# thing in it, and the corrupt payloads are deliberately broken.
GOOD = ('{"sensor_id":"s1","timestamp":"2024-01-01T00:00:00.123456+00:00","temperature":20.0,'
        '"humidity":40.0,"pressure":1000.0,"ph":7.0,"location":"site-0","status":"active"}')


def _decode(spark, payloads):
    df = spark.createDataFrame([(p.encode() if p is not None else None,) for p in payloads], "value binary")
    return [r.asDict() for r in df.select(decode_reading("value").alias("r")).select("r.*").collect()]


def test_decode_cases(spark):
    rows = _decode(spark, [
        GOOD,
        GOOD.replace("2024-01-01T00:00:00.123456+00:00", "2024-01-01T02:00:00+02:00"),
        "{bad", "[]", "", None, "null",
        GOOD.replace('"2024-01-01T00:00:00.123456+00:00"', '"nope"'),
        GOOD.replace('"2024-01-01T00:00:00.123456+00:00"', "1704067200"),
        GOOD.replace('"humidity":40.0', '"humidity":"wet"'),
        GOOD.replace('"humidity":40.0', '"humidity":"1.5"'),
        GOOD.replace('"temperature":20.0', '"temperature":"NaN"'),
        GOOD.replace('"temperature":20.0', '"temperature":NaN'),
        GOOD.replace('"sensor_id":"s1"', '"sensor_id":7'),
        GOOD.replace('}', ',"fw":"1.2"}'),
        GOOD.replace(',"status":"active"', ''),
        GOOD.replace('"active"', '"ACTIVE"'),
    ])
    assert rows[0]["timestamp"] == datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert rows[0]["status"] == "active" and rows[0]["ph"] == 7.0
    assert rows[1]["timestamp"] == datetime(2024, 1, 1)
    for r in rows[2:7]:
        assert all(v is None for v in r.values())
    assert rows[7]["timestamp"] is None and rows[7]["sensor_id"] == "s1"
    assert rows[8]["timestamp"] == datetime(2024, 1, 1)
    assert rows[9]["humidity"] is None and rows[9]["pressure"] == 1000.0
    assert rows[10]["humidity"] is None
    assert math.isnan(rows[11]["temperature"]) and math.isnan(rows[12]["temperature"])
    assert rows[13]["sensor_id"] == "7"
    assert rows[14]["humidity"] == 40.0
    assert rows[15]["status"] is None
    assert rows[16]["status"] == "ACTIVE"


def test_decodable(spark):
    df = spark.createDataFrame(
        [(GOOD.encode(),), (b"[]",), (b"",), (None,), (b"null",), (b'{"a":NaN}',), (b"\xc3\x28",), (b'{"a":',)],
        "value binary",
    )
    assert [r[0] for r in df.select(is_decodable("value")).collect()] == [True, False, False, False, False, True, False, False]


def test_rule_boundaries(spark):
    nan = float("nan")
    base = {"sensor_id": "s", "timestamp": datetime(2024, 1, 1), "humidity": 50.0, "pressure": 1000.0, "ph": 7.0}
    cases = []
    for col, good, bad in [
        ("humidity", [0.0, 100.0], [-0.01, 100.01, None, nan]),
        ("pressure", [800.0, 1100.0], [799.99, 1100.01, None, nan]),
        ("ph", [0.0, 14.0], [-0.01, 14.01, None, nan]),
        ("sensor_id", [""], [None]),
        ("timestamp", [datetime(1970, 1, 1), datetime(2099, 1, 1)], [None]),
    ]:
        cases += [(dict(base, **{col: v}), True) for v in good] + [(dict(base, **{col: v}), False) for v in bad]
    schema = "sensor_id string, timestamp timestamp, humidity double, pressure double, ph double"
    df = spark.createDataFrame([tuple(c[k] for k in base) for c, _ in cases], schema)
    got = df.select(passes().alias("ok"), failed_rules().alias("f")).collect()
    assert [r.ok for r in got] == [ok for _, ok in cases]
    assert all((len(r.f) == 0) == r.ok for r in got)
    assert got[2].f == ["humidity_range"] and got[4].f == ["humidity_null"] and got[5].f == ["humidity_range"]
    assert df.filter(passes()).count() + df.filter(~passes()).count() == df.count()


def test_exact_mean_matches_decimal(spark):
    rng = random.Random(5)
    groups = []
    for g in range(300):
        n = rng.randint(1, 9)
        groups += [(g, rng.randint(-5000, 15000) / 100) for _ in range(n)]
    df = spark.createDataFrame(groups, "g int, x double")
    got = dict(df.groupBy("g").agg(*mean_parts("x", "m")).select("g", mean_result("m")).collect())
    for g in range(300):
        xs = [Decimal(str(x)) for gg, x in groups if gg == g]
        want = (sum(xs) / len(xs)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[g] == float(want), (g, xs)


def test_exact_mean_nan_and_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, 2.0), (2, None), (3, 1.005), (3, None)], "g int, x double")
    got = dict(df.groupBy("g").agg(*mean_parts("x", "m")).select("g", mean_result("m")).collect())
    assert math.isnan(got[1]) and got[2] is None and got[3] == 1.01


def test_percent(spark):
    df = spark.createDataFrame([(1, 8), (0, 0), (2, 3), (1, 3)], "a long, b long")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [12.5, None, 66.67, 33.33]


def _codes(spark, payloads):
    df = spark.createDataFrame([(p.encode() if p is not None else None,) for p in payloads], "value binary")
    return [r.violations for r in with_contract_violations(df).collect()]


def test_contract_codes(spark):
    got = _codes(spark, [
        GOOD,
        GOOD.replace("+00:00", "+02:00"),
        "{bad", "[]", None, "null", GOOD.replace("20.0", "NaN"),
        GOOD.replace('"2024-01-01T00:00:00.123456+00:00"', "1704067200"),
        GOOD.replace('"humidity":40.0', '"humidity":"wet"'),
        GOOD.replace('"humidity":40.0', '"humidity":140'),
        GOOD.replace('"sensor_id":"s1"', '"sensor_id":7'),
        GOOD.replace("}", ',"fw":"1.2"}'),
        GOOD.replace(',"status":"active"', ""),
        GOOD.replace('"active"', '"ACTIVE"'),
        GOOD.replace('"ph":7.0', '"ph":null'),
        GOOD.replace("2024-01-01T00:00:00.123456+00:00", "2024-02-31T00:00:00Z"),
    ])
    assert got[0] == [] and got[1] == []
    assert got[2:7] == [["invalid_json"]] * 5
    assert got[7] == ["type:timestamp"]
    assert got[8] == ["type:humidity"]
    assert got[9] == ["range:humidity"]
    assert got[10] == ["type:sensor_id"]
    assert got[11] == ["extra:fw"]
    assert got[12] == ["required:status"]
    assert got[13] == ["enum:status"]
    assert got[14] == ["type:ph"]
    assert got[15] == ["format:timestamp"]


def test_exact_mean_large_values_take_the_decimal_path(spark):
    df = spark.createDataFrame([(1, 4e12), (1, 1.0), (2, -0.001), (2, 0.0), (3, 9e8), (3, 9e8 + 0.01)], "g int, x double")
    got = dict(df.groupBy("g").agg(*mean_parts("x", "m")).select("g", mean_result("m")).collect())
    assert got[1] == 2000000000000.5 and got[3] == 900000000.01
    assert got[2] == 0.0 and math.copysign(1.0, got[2]) == 1.0


def test_decode_refuses_other_types(spark):
    """Made-up payloads with fields of the wrong type or more than one object."""
    rows = _decode(spark, [
        GOOD.replace('"site-0"', "5").replace('"active"', "true").replace('"s1"', "false"),
        GOOD.replace('"site-0"', '{"a":1}'),
        GOOD.replace("2024-01-01T00:00:00.123456+00:00", "10:00"),
        GOOD.replace('"2024-01-01T00:00:00.123456+00:00"', "1704067200.25"),
        GOOD.replace("20.0", '"Infinity"'),
        GOOD + " xyz", GOOD + GOOD, f"{GOOD},{GOOD}", GOOD.replace('"', "'"), f"[{GOOD}]",
    ])
    assert [rows[0][c] for c in ("location", "status", "sensor_id", "ph")] == [None, None, None, 7.0]
    assert rows[1]["location"] is None and rows[1]["sensor_id"] == "s1"
    assert rows[2]["timestamp"] is None
    assert rows[3]["timestamp"] == datetime(2024, 1, 1, 0, 0, 0, 250000)
    assert rows[4]["temperature"] is None
    assert all(v is None for r in rows[5:] for v in r.values())


def test_trailing_content_is_no_valid_payload(spark):
    payloads = [GOOD, GOOD + " xyz", GOOD + GOOD, f"{GOOD},{GOOD}", GOOD.replace("+00:00", "+00:00\\n")]
    df = spark.createDataFrame([(k, p.encode()) for k, p in enumerate(payloads)], "k int, value binary")
    ok = df.select("k", is_decodable("value").alias("ok")).orderBy("k").collect()
    assert [r.ok for r in ok] == [True, False, False, False, True]
    found = with_contract_violations(df).orderBy("k").collect()
    assert [r.violations for r in found] == [[], ["invalid_json"], ["invalid_json"], ["invalid_json"], ["format:timestamp"]]


def test_means_of_any_size(spark):
    inf = float("inf")
    groups = [([1e31, 2.0], 5e30), ([1e40], 1e40), ([inf, 1.0], inf), ([9e23, 9e23], 9e23), ([2e9, None], 2e9), ([20.505, 20.505], 20.51), ([None], None)]
    df = spark.createDataFrame([(k, v, 3) for k, (values, _) in enumerate(groups) for v in values], "k int, v double, w int")
    got = df.groupBy("k").agg(*mean_parts("v", "m"), *mean_parts("v", "weighted", weight="w")).select("k", mean_result("m"), mean_result("weighted")).orderBy("k").collect()
    assert [r.m for r in got] == [r.weighted for r in got] == [mean for _, mean in groups]


def test_text_after_the_object_is_never_ignored(spark):
    """Made-up payloads that end in a way that closes what a parser may put around them."""
    good = '{"sensor_id":"a","timestamp":"2026-02-10T00:00:00Z"}'
    tails = ["", "]", "] junk", "],[", ",{}", ',{"_mark":1}', ',{"_mark":1}]', "}", " 1", "\n", ' "x"', ',"_mark":1']
    rows = [(t, (good + t).encode()) for t in tails] + [("list", f"[{good}]".encode()), ("two", (good + good).encode()), ("empty", b""), ("none", None)]
    found = with_contract_violations(spark.createDataFrame(rows, "name string, value binary"))
    found = found.select("name", decode_reading("value").sensor_id.alias("id"), is_decodable("value").alias("ok"), "violations")
    for row in found.collect():
        assert (row.id is not None, row.ok, row.violations != ["invalid_json"]) == (row.name in ("", "\n"),) * 3, row
