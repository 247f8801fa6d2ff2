"""Audit reports against plain SQL, and the laws that tie them to the jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from telemetra.plans import audit, pipeline
from tests.compare import assert_same, duck, rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["landed_row_fates", "late_window_alerts", "status_incidents", "sensor_health_history"])
def test_reports_match_sql(spark, data_root, scale, name):
    base = os.path.join(data_root, scale)
    assert_same(getattr(audit, name)(spark, base), duck(base, getattr(audit, f"{name.upper()}_SQL")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_matches_a_comparison_of_all_pairs(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    found, expected = audit.calibration_drift(spark, base), duck(base, audit.CALIBRATION_DRIFT_SQL)
    assert found.columns == expected.columns
    found, expected = spark_rows(found), rows(expected)
    assert [x[:4] for x in found] == [x[:4] for x in expected] and found
    for a, b in zip(found, expected, strict=True):
        assert [x is None for x in a] == [x is None for x in b]
        assert [x for x in a[4:] if x is not None] == pytest.approx([x for x in b[4:] if x is not None], rel=1e-9)


def test_incidents_of_a_busy_sensor_are_the_same(spark, sf001):
    assert spark_rows(audit.status_incidents(spark, sf001, heavy_rows=2)) == spark_rows(audit.status_incidents(spark, sf001))


def test_every_landed_row_has_one_fate(spark, sf001):
    fates = audit.landed_row_fates(spark, sf001)
    assert fates.where("landed <> rejected + already_stored + repeated + added").isEmpty()
    assert fates.agg(F.sum("added")).first()[0] == pipeline.cleanse_raw(spark, sf001).count() > 0


def test_late_rows_add_up(spark, sf001):
    windows = audit.late_window_alerts(spark, sf001).groupBy("window_start", "sensor_id", "location", "events_before", "events_after").count()
    assert windows.where("`count` <> events_after - events_before").isEmpty() and windows.count()
