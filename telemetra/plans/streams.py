"""Watermarked stream queries over the stored message log and raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import spec
from telemetra.functions.codec import decode_reading
from telemetra.functions.rules import passes
from telemetra.operators.dedup import nulls_last
from telemetra.session import spread, stage, use_utc, work_dir
from telemetra.sources.tables import read_table, stream_path
from telemetra.streaming.ingest import read_messages
from telemetra.streaming.watermark import append_to, replay_dedup, stream_first_arrivals, trigger_watermarks

# Messages are taken by arrival in triggers of this many seconds.
TRIGGER_S = 300
# Stable choice among copies of a reading that arrive in one landing run.
TIE_BREAK = ("_kafka_partition", "_kafka_offset", "temperature", "humidity", "pressure", "ph", "location", "status",
             "_kafka_topic")


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Reading fields decoded from each message, with arrival and provenance."""
    return messages.select(
        decode_reading("value").alias("_r"),
        F.col("timestamp").alias("_arrival"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
    ).select(*[F.col(f"_r.{c}").alias(c) for c in spec.READING_COLUMNS], "_arrival", "_partition", "_offset")


def valid_messages(messages: DataFrame, trigger_s: int) -> DataFrame:
    """Valid readings of messages, with the trigger that takes them: those that arrive
    within the same ``trigger_s`` seconds since the epoch."""
    trigger = F.floor(F.unix_micros("_arrival") / F.lit(trigger_s * 1_000_000))
    return decoded_messages(messages).filter(passes()).withColumn("_trigger", trigger)


def stream_window_metrics(spark: SparkSession, base: str, delay_s: int = 300, trigger_s: int = TRIGGER_S) -> DataFrame:
    """Minute metrics of the stored message log, read as a stream with an event-time
    watermark: each window is appended once, when it has closed.

    A log that has been stored holds thousands of triggers. Their watermarks are
    computed beforehand, one row a trigger, and decide which rows come too late. The
    stream can then take as many files at a time as it finds, with the same result.
    """
    use_utc(spark)
    root = work_dir(spark, "stream-metrics")
    log = valid_messages(spread(read_table(spark, base, "sensor_messages")), trigger_s)
    marks = stage(trigger_watermarks(log, "_trigger", "timestamp", delay_s), "watermarks")
    arriving = valid_messages(read_messages(spark, stream_path(spark, base, "sensor_messages")), trigger_s)
    kept = arriving.join(marks, "_trigger").filter(F.col("_watermark").isNull() | (F.col("timestamp") >= F.col("_watermark")))
    metrics = stream_first_arrivals(kept, ("_arrival", "_partition", "_offset"), f"{delay_s} seconds")
    append_to(metrics, f"{root}/metrics", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(metrics.schema).parquet(f"{root}/metrics")


def stream_dedup_watermark(spark: SparkSession, base: str, delay_s: int = 600, clock_slack_s: int = 3600) -> DataFrame:
    """Raw rows a 10-minute-watermark dedup stream keeps when each landing run
    is one trigger; readings stamped more than ``clock_slack_s`` after their
    landing (clock faults) are set aside first."""
    use_utc(spark)
    raw = read_table(spark, base, "sensor_raw")
    slack = F.col("_ingested_at") + F.make_interval(secs=F.lit(clock_slack_s))
    rows = raw.filter(F.col("timestamp").isNotNull() & (F.col("timestamp") <= slack))
    # Within a landing run any copy of a repeated reading may be kept; the
    # lowest partition and offset, then the values, make the choice stable.
    order = [F.col("_ingested_at")] + nulls_last(*TIE_BREAK)
    return replay_dedup(rows, "_ingested_at", spec.IDENTITY, delay_s=delay_s, order=order).select(*spec.RAW_COLUMNS)


# Plain DuckDB restatement of the dedup replay: each landing run is a trigger,
# its watermark the greatest event time of earlier runs minus 10 minutes.
STREAM_DEDUP_WATERMARK_SQL = """
WITH r AS (
  SELECT * FROM sensor_raw
  WHERE "timestamp" IS NOT NULL AND "timestamp" <= _ingested_at + INTERVAL 1 HOUR),
t AS (SELECT _ingested_at, max("timestamp") AS m FROM r GROUP BY 1),
w AS (SELECT _ingested_at, max(m) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 10 MINUTE AS wm FROM t),
k AS (SELECT r.* FROM r JOIN w USING (_ingested_at) WHERE wm IS NULL OR r."timestamp" >= wm),
f AS (SELECT *, min(_ingested_at) OVER (PARTITION BY sensor_id, "timestamp") AS first_run FROM k)
SELECT sensor_id, ("timestamp" AT TIME ZONE 'UTC') AS "timestamp", temperature, humidity, pressure, ph, location,
       status, (_ingested_at AT TIME ZONE 'UTC') AS _ingested_at, _kafka_offset, _kafka_partition, _kafka_topic
FROM f WHERE _ingested_at = first_run
QUALIFY row_number() OVER (PARTITION BY sensor_id, "timestamp" ORDER BY _kafka_partition NULLS LAST,
  _kafka_offset NULLS LAST, temperature NULLS LAST, humidity NULLS LAST, pressure NULLS LAST, ph NULLS LAST,
  location NULLS LAST, status NULLS LAST, _kafka_topic NULLS LAST) = 1
"""
