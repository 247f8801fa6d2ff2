"""Dashboard queries over the stored minute metrics.

The clock is always a parameter, so a card is reproducible; lookbacks have a
lower bound only, so windows stamped after ``as_of`` (clock faults) show up
as they would on a live dashboard.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.numeric import mean_parts, mean_result, percent


def since(df: DataFrame, column: str, as_of: datetime, lookback: timedelta, day_column: str | None = None) -> DataFrame:
    """Rows with ``column >= as_of - lookback``; no upper bound.

    When the table is partitioned by day, ``day_column`` adds the matching
    partition bound so the scan skips older partitions.
    """
    start = as_of - lookback
    out = df.filter(F.col(column) >= F.lit(start).cast("timestamp"))
    if day_column and day_column in df.columns:
        out = out.filter(F.col(day_column) >= F.lit(start.date()))
    return out


def as_of(df: DataFrame, stamp_column: str, at: datetime) -> DataFrame:
    """Rows an append-only layer held at ``at``, read from its audit stamp
    (``_ingested_at`` for raw rows, ``_processed_at`` for clean rows). Not
    valid for the metrics layer, whose rows are replaced in place."""
    return df.filter(F.col(stamp_column) <= F.lit(at).cast("timestamp"))


def recent_metrics(metrics: DataFrame, as_of: datetime, lookback: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Every stored window of the lookback, newest first."""
    return (
        since(metrics, "window_start", as_of, lookback, "window_date")
        .select("sensor_id", "location", "avg_temperature", "avg_humidity", "event_count", "window_start")
        .orderBy(F.col("window_start").desc())
    )


def sensor_health(metrics: DataFrame, as_of: datetime, lookback: timedelta = timedelta(hours=1)) -> DataFrame:
    """Status totals and the share of active events per sensor and location,
    worst first; a zero total gives a NULL share, sorted last."""
    return (
        since(metrics, "window_start", as_of, lookback, "window_date")
        .groupBy("sensor_id", "location")
        .agg(
            F.sum("active_count").alias("active_count"),
            F.sum("degraded_count").alias("degraded_count"),
            F.sum("offline_count").alias("offline_count"),
            F.sum("event_count").alias("total_event_count"),
        )
        .withColumn("health_pct", percent("active_count", "total_event_count"))
        .orderBy(F.col("health_pct").asc_nulls_last())
    )


def location_trends(
    metrics: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=24),
    bucket: str | None = None,
) -> DataFrame:
    """Unweighted mean of the stored window means per time slot and location.

    With ``bucket`` (e.g. ``"5 minutes"``) slots are epoch-aligned buckets of
    window starts named ``bucket_start``; otherwise each minute is its own slot.
    """
    rows = since(metrics, "window_start", as_of, lookback, "window_date")
    if bucket:
        slot = F.window("window_start", bucket).start.alias("bucket_start")
        name = "bucket_start"
    else:
        slot = F.col("window_start")
        name = "window_start"
    return (
        rows.groupBy(slot, "location")
        .agg(*mean_parts("avg_temperature", "avg_temperature"), *mean_parts("avg_humidity", "avg_humidity"))
        .select(name, "location", mean_result("avg_temperature"), mean_result("avg_humidity"))
        .orderBy(F.col(name), F.col("location").asc_nulls_last())
    )
