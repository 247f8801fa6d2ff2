"""The SQL table functions return the rows of the DataFrame cards."""

from __future__ import annotations

import os

import pytest

from telemetra.plans import dashboard, sql_cards
from tests.compare import assert_same, duck, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cards_in_sql(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    sql_cards.register_cards(spark, base)
    for name, card in (("recent_metrics_at", dashboard.recent_metrics), ("sensor_health_at", dashboard.sensor_health), ("location_trends_at", dashboard.location_trends)):
        found, expected = spark.sql(f"SELECT * FROM {name}(:at)", args={"at": dashboard.DEFAULT_AS_OF}), card(spark, base)
        assert found.columns == expected.columns
        assert spark_rows(found) == spark_rows(expected) and expected.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_health_drops(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    assert_same(sql_cards.health_drops(spark, base), duck(base, sql_cards.HEALTH_DROPS_SQL))
