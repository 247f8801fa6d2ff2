"""Event-time watermarks: windowed metrics and deduplication on streams.

Two forms of each operator:

* the streaming job (``stream_metrics``, ``stream_dedup``) built on
  ``withWatermark``, ``dropDuplicates`` and a windowed aggregation in append
  mode, with its state kept in the checkpoint;
* a batch replay (``replay_metrics``, ``replay_dedup``) that computes exactly
  what the streaming job emits for a given assignment of rows to triggers.
  The watermark of trigger k only depends on the greatest event time of the
  triggers before it (rows it drops are below that maximum), so the replay
  needs one row per trigger for the running maximum and then a plain filter,
  dedup and aggregation over all rows in parallel. It reproduces a stream's
  output after the fact, for audits and backfills, at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra import spec
from telemetra.operators.dedup import keep_first
from telemetra.operators.metrics import window_metrics

METRICS_OUT = [c for c in spec.METRIC_COLUMNS if c != "_processed_at"]


def trigger_watermarks(rows: DataFrame, trigger: str, event: str, delay_s: int) -> DataFrame:
    """One row per trigger value with the watermark in force during it:
    the greatest event time of all earlier triggers minus the delay."""
    per_trigger = rows.groupBy(trigger).agg(F.max(event).alias("_max_event"))
    earlier = Window.orderBy(trigger).rowsBetween(Window.unboundedPreceding, -1)
    return per_trigger.select(
        trigger,
        (F.max("_max_event").over(earlier) - F.make_interval(secs=F.lit(delay_s))).alias("_watermark"),
    )


def not_late(rows: DataFrame, trigger: str, event: str, delay_s: int) -> DataFrame:
    """Rows at or above the watermark of their trigger."""
    marks = trigger_watermarks(rows, trigger, event, delay_s)
    joined = rows.join(marks, trigger)
    return joined.filter(F.col("_watermark").isNull() | (F.col(event) >= F.col("_watermark"))).drop("_watermark")


def replay_dedup(rows: DataFrame, trigger: str, keys, event: str = "timestamp", delay_s: int = 600,
                 order: list[Column] | None = None) -> DataFrame:
    """Rows a watermarked ``dropDuplicates(keys)`` stream keeps: late rows
    dropped, then the first arrival (earliest trigger) of each key."""
    kept = not_late(rows, trigger, event, delay_s)
    return keep_first(kept, keys, order or [F.col(trigger)])


def replay_metrics(valid: DataFrame, trigger: str, event: str = "timestamp", delay_s: int = 300,
                   order: list[Column] | None = None, size: str = "1 minute") -> DataFrame:
    """Windows a watermarked append-mode metrics stream emits: rows below the
    watermark dropped, repeats counted once (first arrival), and only windows
    whose end is at or below the final watermark."""
    kept = replay_dedup(valid, trigger, spec.IDENTITY, event, delay_s, order)
    final = valid.agg(F.max(event)).first()[0]
    if final is None:
        return window_metrics(kept.limit(0), size=size, time=event).select(*METRICS_OUT)
    closed_by = F.lit(final).cast("timestamp") - F.make_interval(secs=F.lit(delay_s))
    return window_metrics(kept, size=size, time=event).filter(F.col("window_end") <= closed_by).select(*METRICS_OUT)


# ---------------------------------------------------------------- streaming

def stream_metrics(valid: DataFrame, delay: str = "5 minutes", size: str = "1 minute") -> DataFrame:
    """Streaming minute metrics with an event-time watermark (append mode
    emits each window once, after it closes)."""
    deduped = valid.withWatermark("timestamp", delay).dropDuplicates(list(spec.IDENTITY))
    return window_metrics(deduped, size=size).select(*METRICS_OUT)


def stream_first_arrivals(valid: DataFrame, arrival, delay: str = "5 minutes", size: str = "1 minute") -> DataFrame:
    """Like ``stream_metrics``, but of a repeated reading the row that comes first by the
    ``arrival`` columns counts, also among rows of one trigger."""
    values = [c for c in spec.READING_COLUMNS if c not in spec.IDENTITY]
    first = F.min_by(F.struct(*values), F.struct(*arrival)).alias("_first")
    readings = valid.withWatermark("timestamp", delay).groupBy(*spec.IDENTITY).agg(first)
    return window_metrics(readings.select(*spec.IDENTITY, "_first.*"), size=size).select(*METRICS_OUT)


def stream_dedup(rows: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Streaming removal of repeated readings with bounded state."""
    return rows.withWatermark("timestamp", delay).dropDuplicates(list(spec.IDENTITY))


def append_to(df: DataFrame, path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Appends a stream to a Parquet folder (exactly once through the sink log)."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start(path)


def stream_sessions(readings: DataFrame, gap_s: int = 300, delay: str = "10 minutes") -> DataFrame:
    """Streaming activity sessions per sensor: a reading joins the open
    session when it comes less than ``gap_s`` seconds after the previous one.
    Sessions are emitted once the watermark passes their end (append mode),
    with the same columns as the batch ``sessions`` report.

    Spark merges session windows that touch, so the window is one
    microsecond shorter than the gap: readings exactly ``gap_s`` apart then
    fall into separate sessions, as in the batch report."""
    window = f"{gap_s * 1_000_000 - 1} microseconds"
    return (
        readings.withWatermark("timestamp", delay)
        .groupBy(F.session_window("timestamp", window).alias("_s"), "sensor_id")
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("last_reading"),
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("status") == "active").alias("_active"),
        )
        .select(
            "sensor_id", "session_start", "last_reading", "readings",
            (F.col("_active") / F.col("readings")).cast("double").alias("active_share"),
        )
    )
