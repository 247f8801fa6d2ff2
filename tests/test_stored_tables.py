"""Jobs over stored tables: files or folders, and without copies of what they don't touch."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from telemetra import spec
from telemetra.plans import pipeline
from telemetra.plans.pipeline import METRIC_VALUES, aggregate, over_clean, over_metrics, replay
from telemetra.sources.tables import LAYER_SCHEMAS, read_table, stream_path
from tests.compare import spark_rows

DAY = date(2026, 2, 10)


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory) -> str:
    """The small tables, each as a folder of three files."""
    base = str(tmp_path_factory.mktemp("tables"))
    for name in LAYER_SCHEMAS:
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("query, stamps", [
    (pipeline.ingest_messages, ["_ingested_at"]), (pipeline.cleanse_raw, ["_processed_at"]), (pipeline.dead_letter_output, []),
    (pipeline.refresh_all_layers, ["_processed_at"]),
])
def test_folders_give_the_rows_of_files(spark, sf0001, folders, query, stamps):
    rows = spark_rows(query(spark, folders).drop(*stamps))
    assert rows == spark_rows(query(spark, sf0001).drop(*stamps)) and rows


def test_a_missing_table_fails(spark, folders):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_path(spark, folders + "/none", "sensor_raw")


def test_upsert_writes_only_touched_days(spark, sf001, tmp_path):
    clean = read_table(spark, sf001, "sensor_clean").where(F.to_date("timestamp") == F.lit(DAY))
    metrics = over_metrics(spark, sf001, str(tmp_path))
    key = list(spec.METRIC_KEY)
    stored = read_table(spark, sf001, "sensor_metrics")
    aggregate(clean, metrics)
    assert metrics.written_days(spark) == [DAY]
    found = metrics.read_data(spark).select(*key, *METRIC_VALUES)
    other = F.to_date("window_start") != F.lit(DAY)
    assert spark_rows(found.where(other)) == spark_rows(stored.where(other).select(*key, *METRIC_VALUES))
    first = spark_rows(metrics.read_data(spark))
    aggregate(clean, metrics)
    assert spark_rows(metrics.read_data(spark)) == first


def test_a_day_that_a_replay_empties_hides_the_stored_one(spark, sf001, tmp_path):
    clean, metrics = over_clean(spark, sf001, str(tmp_path)), over_metrics(spark, sf001, str(tmp_path))
    before = clean.read_data(spark).where(F.to_date("timestamp") != F.lit(DAY)).count()
    start = datetime(DAY.year, DAY.month, DAY.day)
    replay(read_table(spark, sf001, "sensor_raw").limit(0), clean, metrics, start, start + timedelta(days=1), spec.SENSOR_RULES)
    assert clean.written_days(spark) == metrics.written_days(spark) == [DAY]
    assert clean.read_data(spark).count() == before
    assert metrics.read_data(spark).where(F.to_date("window_start") == F.lit(DAY)).isEmpty()
