"""Jobs that repair stored layers: rebuilding them from raw rows, applying corrections,
withdrawing faulty runs and filling in missing locations.

All but the rebuild rewrite only the days that change, and take the minute metrics along.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import spec
from telemetra.operators.dedup import keep_first_arrival
from telemetra.operators.metrics import window_metrics
from telemetra.operators.quality import split_valid
from telemetra.operators.sequences import HEAVY_ROWS, TIME_BUCKET, running_max, with_time_bucket
from telemetra.plans.pipeline import aggregate, over_clean, over_metrics, refresh_metric_days
from telemetra.plans.sqltext import utc_sql, valid_sql
from telemetra.session import prepare, stage, work_dir
from telemetra.sources import releases
from telemetra.sources.layers import Layer, clean_layer, metrics_layer
from telemetra.sources.tables import read_table
from telemetra.streaming.cleanse import conform_clean

# What a correction can change in a reading.
VALUES = ("temperature", "humidity", "pressure", "ph", "location", "status")


def _days(rows: DataFrame, time: str) -> list[date]:
    return [x[0] for x in rows.select(F.to_date(time)).distinct().collect()]


def _same(left: DataFrame, right: DataFrame, keys) -> Column:
    """Equal keys, with NULL equal to NULL only."""
    return reduce(Column.__and__, (left[k].eqNullSafe(right[k]) for k in keys))


# ------------------------------------------------------------------- rebuild

def rebuild(raw: DataFrame, root: str, rules: spec.Rules = spec.SENSOR_RULES, processed_at: datetime | None = None) -> tuple[Layer, Layer]:
    """Builds the clean and metrics layers from ``raw`` alone, beside those in use, and
    then releases both together below ``root``. A failure before that changes nothing.
    """
    spark = raw.sparkSession
    folder = f"{root}/rebuilt-{uuid.uuid4().hex[:12]}"
    clean, metrics = clean_layer(f"{folder}/clean"), metrics_layer(f"{folder}/metrics")
    valid, _ = split_valid(raw, rules)
    stamp = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    clean.adopt(conform_clean(keep_first_arrival(valid.select(*spec.RAW_COLUMNS)), stamp))
    metrics.adopt(window_metrics(clean.read_data(spark), processed_at=stamp))
    releases.publish(spark, root, {"clean": clean.path, "metrics": metrics.path})
    return clean, metrics


def released(spark: SparkSession, root: str) -> tuple[Layer, Layer] | None:
    """The clean and metrics layers of the last release below ``root``."""
    found = releases.current(spark, root)
    return (clean_layer(found["clean"]), metrics_layer(found["metrics"])) if found else None


def rebuild_from_raw(spark: SparkSession, base: str) -> DataFrame:
    """The clean table rebuilt from all stored raw rows, as if nothing had been stored."""
    prepare(spark)
    root = work_dir(spark, "rebuild")
    rebuild(read_table(spark, base, "sensor_raw"), root)
    clean, _ = released(spark, root)
    return clean.read_data(spark).select(*spec.READING_COLUMNS, "_dedup_key")


# --------------------------------------------------------------- corrections

def find_corrections(raw: DataFrame, clean: DataFrame, rules: spec.Rules = spec.SENSOR_RULES) -> DataFrame:
    """One row per stored reading that later raw rows correct: its key, ``landed``, the
    time of its latest corrections, their ``new`` values, whether they ``agree``, and the
    ``old`` values.

    Corrections are valid rows that landed after the reading was written. Those of one
    landing run are reduced to their smallest and greatest values, which differ exactly
    if any two of them do, so a reading corrected many times needs little room."""
    valid, _ = split_valid(raw, rules)
    stored = clean.select(*spec.IDENTITY, "_processed_at", F.struct(*VALUES).alias("old"))
    later = valid.select(*spec.IDENTITY, "_ingested_at", F.struct(*VALUES).alias("new")).join(stored, list(spec.IDENTITY))
    runs = later.where("_ingested_at > _processed_at").groupBy(*spec.IDENTITY, "_ingested_at").agg(
        F.min("new").alias("low"), F.max("new").alias("high"), F.first("old").alias("old"))
    last = F.max_by(F.struct("_ingested_at", "low", "high", "old"), "_ingested_at").alias("last")
    return runs.groupBy(*spec.IDENTITY).agg(last).select(
        *spec.IDENTITY, F.col("last._ingested_at").alias("landed"), F.col("last.low").alias("new"),
        F.col("last.low").eqNullSafe(F.col("last.high")).alias("agree"), F.col("last.old").alias("old"))


def correct(raw: DataFrame, clean: Layer, metrics: Layer, conflicts: str, rules: spec.Rules = spec.SENSOR_RULES) -> DataFrame:
    """Gives stored readings the values of their latest corrections, and rebuilds the
    metrics of the days this changes. Readings whose latest corrections disagree stay; the
    raw rows in question are written to ``conflicts``. Returns the keys of changed ones."""
    spark = raw.sparkSession
    found = stage(find_corrections(raw, clean.read_data(spark), rules), "corrections")
    valid, _ = split_valid(raw, rules)
    open_ones = found.where("not agree").select(*spec.IDENTITY, F.col("landed").alias("_ingested_at"))
    valid.join(open_ones, [*spec.IDENTITY, "_ingested_at"], "left_semi").select(*spec.RAW_COLUMNS).write.mode("overwrite").parquet(conflicts)
    changed = found.where(F.col("agree") & ~F.col("old").eqNullSafe(F.col("new")))
    if days := _days(changed, "timestamp"):
        rows = clean.read(spark, days).join(changed.select(*spec.IDENTITY, "new"), list(spec.IDENTITY), "left")
        value = lambda c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
        clean.rewrite_days(rows.select(*(value(c) if c in VALUES else c for c in spec.CLEAN_COLUMNS)), days)
        refresh_metric_days(clean, metrics, days)
    return changed.select(*spec.IDENTITY)


def apply_corrections(spark: SparkSession, base: str) -> DataFrame:
    """The stored clean table with all later corrections applied, and which rows changed."""
    prepare(spark)
    root = work_dir(spark, "corrections")
    clean = over_clean(spark, base, root)
    changed = correct(read_table(spark, base, "sensor_raw"), clean, over_metrics(spark, base, root), f"{root}/conflicts")
    rows = clean.read_data(spark).join(changed.withColumn("corrected", F.lit(True)), list(spec.IDENTITY), "left")
    return rows.select(*spec.READING_COLUMNS, "_dedup_key", F.coalesce("corrected", F.lit(False)).alias("corrected"))


# ------------------------------------------------------------------- windows

def windows_of(clean: DataFrame) -> DataFrame:
    """The minute windows that some clean rows belong to."""
    return clean.select(F.date_trunc("minute", "timestamp").alias("window_start"), "sensor_id", "location").distinct()


def restate_windows(clean: Layer, metrics: Layer, windows: DataFrame) -> None:
    """Computes the given minute windows anew from the clean layer; those without readings
    are deleted. Other windows keep their rows, and other days their files."""
    spark = windows.sparkSession
    windows = stage(windows, "changed-windows")
    if not (days := _days(windows, "window_start")):
        return
    rows = clean.read(spark, days).withColumn("window_start", F.date_trunc("minute", "timestamp"))
    fresh = window_metrics(rows.join(windows, _same(rows, windows, spec.METRIC_KEY), "left_semi"))
    stored = metrics.read(spark, days)
    kept = stored.join(windows, _same(stored, windows, spec.METRIC_KEY), "left_anti").select(*spec.METRIC_COLUMNS)
    metrics.rewrite_days(kept.unionByName(fresh), days)


# Runs of the faulty deployment: written from the first time on and before the second.
FAULTY_RUNS = (datetime(2026, 2, 11), datetime(2026, 2, 12))


def withdraw(clean: Layer, metrics: Layer, start: datetime, end: datetime, spark: SparkSession) -> None:
    """Takes back all clean rows written in [start, end), whatever their event time, and
    restates the minute windows they were in."""
    stamp = F.col("_processed_at")
    faulty = (stamp >= F.lit(start).cast("timestamp")) & (stamp < F.lit(end).cast("timestamp"))
    windows = stage(windows_of(clean.read(spark).where(faulty)), "withdrawn-windows")
    if days := _days(windows, "window_start"):
        clean.rewrite_days(clean.read(spark, days).where(~faulty), days)
        restate_windows(clean, metrics, windows)


def withdraw_cleanse_runs(spark: SparkSession, base: str) -> DataFrame:
    """The metrics table after a day's cleansing runs have been withdrawn."""
    prepare(spark)
    root = work_dir(spark, "withdraw")
    clean, metrics = over_clean(spark, base, root), over_metrics(spark, base, root)
    aggregate(clean.read_data(spark), metrics)
    withdraw(clean, metrics, *FAULTY_RUNS, spark)
    return metrics.read_data(spark)


# ----------------------------------------------------------------- locations

def is_blank(column: str) -> Column:
    """NULL, empty or made of spaces only."""
    return F.coalesce(F.trim(column) == "", F.lit(True))


def last_known_locations(clean: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Adds ``known``: for a reading without location the one its sensor reported last
    before it, else NULL. Ids made of spaces name no sensor."""
    known = F.when(~is_blank("location"), F.struct("timestamp", "location"))
    rows = with_time_bucket(clean, ["sensor_id"], "timestamp", heavy_rows)
    rows = running_max(rows, ["sensor_id"], ["timestamp"], known, F.col(TIME_BUCKET), "_last", inclusive=False)
    missing = is_blank("location") & ~is_blank("sensor_id")
    return rows.withColumn("known", F.when(missing, F.col("_last.location"))).drop("_last", TIME_BUCKET)


def fill_locations(clean: Layer, metrics: Layer, spark: SparkSession) -> DataFrame:
    """Stores the last known location of readings without one and restates the minute
    windows they leave and join. Returns the keys of filled readings."""
    filled = last_known_locations(clean.read_data(spark)).where("known is not null")
    filled = stage(filled.select(*spec.IDENTITY, "location", "known"), "filled")
    if days := _days(filled, "timestamp"):
        rows = clean.read(spark, days).join(filled.select(*spec.IDENTITY, "known"), list(spec.IDENTITY), "left")
        clean.rewrite_days(rows.withColumn("location", F.coalesce("known", "location")), days)
        restate_windows(clean, metrics, windows_of(filled).union(windows_of(filled.withColumn("location", F.col("known")))).distinct())
    return filled.select(*spec.IDENTITY)


def fill_missing_locations(spark: SparkSession, base: str) -> DataFrame:
    """The stored clean table with missing locations filled in, and which rows were."""
    prepare(spark)
    root = work_dir(spark, "locations")
    clean = over_clean(spark, base, root)
    filled = fill_locations(clean, over_metrics(spark, base, root), spark)
    rows = clean.read_data(spark).join(filled.withColumn("filled", F.lit(True)), list(spec.IDENTITY), "left")
    return rows.select(*spec.READING_COLUMNS, "_dedup_key", F.coalesce("filled", F.lit(False)).alias("filled"))


# ------------------------------------------------------------ SQL restatements

_TIME = utc_sql('"timestamp"')
_READING = f'sensor_id, {_TIME} AS "timestamp", temperature, humidity, pressure, ph'

REBUILD_FROM_RAW_SQL = f"""
SELECT {_READING}, location, status, sensor_id || '|' || CAST({_TIME} AS VARCHAR) AS _dedup_key
FROM sensor_raw WHERE {valid_sql()}
QUALIFY row_number() OVER (PARTITION BY sensor_id, "timestamp" ORDER BY _kafka_partition NULLS LAST, _kafka_offset NULLS LAST,
  _ingested_at, temperature NULLS LAST, humidity, pressure, ph, location NULLS LAST, status NULLS LAST) = 1
"""

APPLY_CORRECTIONS_SQL = f"""
WITH valid AS (SELECT * FROM sensor_raw WHERE {valid_sql()}),
later AS (
  SELECT r.* FROM valid r JOIN sensor_clean c ON r.sensor_id = c.sensor_id AND r."timestamp" = c."timestamp"
  WHERE r._ingested_at > c._processed_at),
latest AS (
  SELECT DISTINCT sensor_id, "timestamp", temperature, humidity, pressure, ph, location, status FROM later
  QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY sensor_id, "timestamp")),
agreed AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY sensor_id, "timestamp") = 1)
SELECT c.sensor_id, {utc_sql('c."timestamp"')} AS "timestamp",
  {', '.join(f'CASE WHEN a.sensor_id IS NULL THEN c.{x} ELSE a.{x} END AS {x}' for x in VALUES)}, c._dedup_key,
  a.sensor_id IS NOT NULL AND ({' OR '.join(f'a.{x} IS DISTINCT FROM c.{x}' for x in VALUES)}) AS corrected
FROM sensor_clean c LEFT JOIN agreed a ON a.sensor_id = c.sensor_id AND a."timestamp" = c."timestamp"
"""

FILL_MISSING_LOCATIONS_SQL = f"""
WITH known AS (
  SELECT *, last_value(CASE WHEN trim(location) <> '' THEN location END IGNORE NULLS) OVER (
    PARTITION BY sensor_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_known
  FROM sensor_clean),
filled AS (SELECT *, coalesce(trim(location), '') = '' AND trim(sensor_id) <> '' AND last_known IS NOT NULL AS filled FROM known)
SELECT {_READING}, CASE WHEN filled THEN last_known ELSE location END AS location, status, _dedup_key, filled FROM filled
"""
