"""Repair jobs against plain SQL and plain recomputation, and after failures."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from telemetra import spec
from telemetra.plans import repair
from telemetra.plans.pipeline import METRIC_VALUES, aggregate, over_clean, over_metrics
from telemetra.sources.tables import read_table
from tests.compare import assert_same, duck, spark_rows

WINDOW = [*spec.METRIC_KEY, *METRIC_VALUES]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["rebuild_from_raw", "apply_corrections", "fill_missing_locations"])
def test_results_match_sql(spark, data_root, scale, name):
    base = os.path.join(data_root, scale)
    assert_same(getattr(repair, name)(spark, base), duck(base, getattr(repair, f"{name.upper()}_SQL")))


def test_a_failed_rebuild_leaves_both_layers(spark, sf0001, tmp_path, monkeypatch):
    raw, root = read_table(spark, sf0001, "sensor_raw"), str(tmp_path)
    assert repair.released(spark, root) is None
    repair.rebuild(raw, root)
    before = [spark_rows(x.read_data(spark)) for x in repair.released(spark, root)]
    assert before[0] and sum(x.event_count for x in repair.released(spark, root)[1].read_data(spark).collect()) == len(before[0])
    with monkeypatch.context() as patch:
        patch.setattr(repair, "window_metrics", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            repair.rebuild(raw.limit(10), root)
    assert [spark_rows(x.read_data(spark)) for x in repair.released(spark, root)] == before
    repair.rebuild(raw.limit(0), root)
    assert [x.read_data(spark).count() for x in repair.released(spark, root)] == [0, 0]


def made_up_clean(spark) -> tuple:
    """Made-up readings of two days, stored at noon of each."""
    rows = [("a", datetime(2026, 2, d, 1, 0, s), 20.0, 50.0, 1000.0, 7.0, "x", "active", datetime(2026, 2, d, 12), "k") for d in (3, 4) for s in (0, 5)]
    return spark.createDataFrame(rows, spec.CLEAN_SCHEMA), rows


def test_corrections_touch_their_days_only(spark, sf0001, tmp_path):
    """The latest correction counts; disagreeing ones are set aside whole."""
    stored, _ = made_up_clean(spark)
    clean, metrics = over_clean(spark, sf0001, str(tmp_path)).replacing(stored), over_metrics(spark, sf0001, str(tmp_path))
    raw = lambda day, second, landed, temperature, status="active": ("a", datetime(2026, 2, day, 1, 0, second), temperature, 50.0, 1000.0, 7.0, "x", status, datetime(2026, 2, 5, landed), 1, 1, "t")
    nan = float("nan")
    rows = [raw(3, 0, 1, 1.0), raw(3, 0, 2, nan), raw(3, 0, 2, nan), raw(4, 0, 1, 3.0), raw(4, 0, 2, 4.0), raw(4, 0, 2, 4.0, None), raw(4, 5, 1, 20.0)]
    changed = repair.correct(spark.createDataFrame(rows, spec.RAW_SCHEMA), clean, metrics, f"{tmp_path}/conflicts")
    assert [x.timestamp for x in changed.collect()] == [datetime(2026, 2, 3, 1)]
    assert clean.written_days(spark) == metrics.written_days(spark) == [date(2026, 2, 3)]
    assert sorted(str(x.temperature) for x in clean.read_data(spark).collect()) == ["20.0", "20.0", "20.0", "nan"]
    assert spark.read.parquet(f"{tmp_path}/conflicts").count() == 2


def test_filled_locations_move_their_windows(spark, sf001, tmp_path):
    clean, metrics = over_clean(spark, sf001, str(tmp_path)), over_metrics(spark, sf001, str(tmp_path))
    aggregate(clean.read_data(spark), metrics)
    assert repair.fill_locations(clean, metrics, spark).count() > 0
    again = spark_rows(metrics.read_data(spark).select(*WINDOW))
    aggregate(clean.read_data(spark), metrics)
    assert spark_rows(metrics.read_data(spark).select(*WINDOW)) == again
    assert repair.fill_locations(clean, metrics, spark).count() == 0
