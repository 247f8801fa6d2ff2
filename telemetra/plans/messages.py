"""Reports over the readings topic: contract checks, undecodable payloads,
partition skew, offsets and arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.codec import decode_reading, is_decodable, wide_fields, with_contract_violations
from telemetra.functions.numeric import mean_parts, mean_result
from telemetra.functions.rules import passes
from telemetra.operators.sequences import HEAVY_ROWS, TIME_BUCKET, running_max, with_previous, with_time_bucket
from telemetra.session import spread, stage, use_utc, work_dir
from telemetra.sources.tables import read_table

# Offsets per bucket when ordering a partition's offsets in parallel.
OFFSET_BUCKET = 1 << 20


def _messages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sensor_messages")


def _parsed(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """The message columns a payload-parsing report needs, spread over the
    cores when the log arrives in fewer partitions than there are cores."""
    return spread(_messages(spark, base).select(*columns))


def check_contract(spark: SparkSession, base: str) -> DataFrame:
    """Every message breaking the event contract with its sorted violation codes."""
    checked = with_contract_violations(_parsed(spark, base, "partition", "offset", "value"))
    return checked.select("partition", "offset", "violations").filter(F.size("violations") > 0)


def contract_violation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages per arrival day and violation code (each code once per message)."""
    checked = with_contract_violations(_parsed(spark, base, "timestamp", "value"))
    return (
        checked.select(F.to_date("timestamp").alias("day"), F.explode("violations").alias("code"))
        .groupBy("day", "code")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def undecodable(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not UTF-8 text of one JSON object, with the
    original bytes kept."""
    return messages.filter(~is_decodable("value")).select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key_text"),
        F.col("timestamp").alias("arrived"),
        F.col("value").alias("payload"),
    )


def quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Writes the undecodable messages to their own Parquet output and
    returns that output."""
    undecodable(messages).write.mode("overwrite").parquet(path)
    return messages.sparkSession.read.parquet(path)


def quarantine_undecodable(spark: SparkSession, base: str) -> DataFrame:
    """Undecodable messages, written to their own output and read back."""
    return quarantine(_parsed(spark, base, "partition", "offset", "key", "timestamp", "value"),
                      work_dir(spark, "quarantine"))


def key_payload_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose key names another sensor than their payload."""
    m = _parsed(spark, base, "partition", "offset", "key", "value").select(
        "partition", "offset", F.col("key").cast("string").alias("key_text"),
        decode_reading("value", ["sensor_id"]).sensor_id.alias("payload_sensor_id"),
    )
    return m.filter(
        F.col("key_text").isNotNull() & F.col("payload_sensor_id").isNotNull()
        & (F.col("key_text") != F.col("payload_sensor_id"))
    )


def partition_load(spark: SparkSession, base: str) -> DataFrame:
    """Load per topic partition and the share carried by its busiest key."""
    m = _messages(spark, base)
    per_key = m.filter(F.col("key").isNotNull()).groupBy("partition", "key").agg(F.count(F.lit(1)).alias("_n"))
    top = per_key.groupBy("partition").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.min_by(F.struct("key", "_n"), F.struct(-F.col("_n"), F.col("key"))).alias("_top"),
    )
    totals = m.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return totals.join(top, "partition", "left").select(
        "partition",
        "messages",
        "null_keys",
        F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
        F.col("_top.key").cast("string").alias("top_key"),
        F.col("_top._n").alias("top_key_messages"),
        (F.col("_top._n") / F.col("messages")).cast("double").alias("top_share"),
        "first_offset",
        "last_offset",
    )


def top_reporting_sensors(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The busiest sensors by message count with their share of traffic.

    The top-k is a per-task bounded heap merged on one task (at most ``top``
    rows per task reach it); the traffic total is one scalar.
    """
    m = _parsed(spark, base, "value").select(decode_reading("value", ["sensor_id"]).sensor_id.alias("sensor_id"))
    counts = m.filter(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("messages"))
    counts = stage(counts, "sensor-counts")  # read for the total and the ranking
    total = counts.agg(F.sum("messages")).first()[0] or 0
    best = counts.orderBy(F.col("messages").desc(), F.col("sensor_id").asc()).limit(top)
    w = Window.orderBy(F.col("messages").desc(), F.col("sensor_id").asc())
    return best.select(
        F.row_number().over(w).alias("rank"),
        "sensor_id",
        "messages",
        (F.col("messages") / F.lit(float(total) if total else None)).cast("double").alias("share"),
    )


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gaps between consecutive retained offsets of each partition."""
    m = _messages(spark, base).select("partition", "offset")
    rows = with_previous(m, ["partition"], ["offset"], ["offset"], F.floor(F.col("offset") / OFFSET_BUCKET))
    return rows.filter(F.col("offset") - F.col("prev_offset") > 1).select(
        "partition",
        F.col("prev_offset").alias("after_offset"),
        F.col("offset").alias("before_offset"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def out_of_order_arrivals(spark: SparkSession, base: str, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Messages that arrived after a later reading of the same sensor."""
    m = _parsed(spark, base, "partition", "offset", "timestamp", "value")
    r = decode_reading("value", ["sensor_id", "timestamp"])
    rows = m.select(
        "partition", "offset", F.col("timestamp").alias("arrival"),
        r.sensor_id.alias("sensor_id"), r.timestamp.alias("event_time"),
    ).filter(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    rows = stage(rows, "arrivals")  # the ordered steps read them several times
    rows = with_time_bucket(rows, ["sensor_id"], "arrival", heavy_rows)
    rows = running_max(
        rows, ["sensor_id"], ["arrival", "partition", "offset"], F.col("event_time"),
        F.col(TIME_BUCKET), "max_prior_event_time", inclusive=False,
    ).drop(TIME_BUCKET)
    return rows.filter(F.col("max_prior_event_time") > F.col("event_time")).select(
        "partition", "offset", "sensor_id", "event_time", "max_prior_event_time",
        (F.unix_micros("max_prior_event_time") - F.unix_micros("event_time")).alias("behind_us"),
    )


def ingest_lag_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival minute: volume, readings without event time and lateness."""
    m = _parsed(spark, base, "timestamp", "value")
    event = decode_reading("value", ["timestamp"]).timestamp
    lag = F.unix_micros("timestamp") - F.unix_micros(event)
    return (
        m.select(F.date_trunc("minute", "timestamp").alias("minute"), event.alias("_event"), lag.alias("_lag"))
        .groupBy("minute")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_event").isNull()).alias("no_event_time"),
            F.count_if(F.col("_lag") > 5 * 60_000_000).alias("late_over_5min"),
            (F.max("_lag") / F.lit(1e6)).alias("max_lag_s"),
            F.count_if(F.col("_lag") < 0).alias("early"),
        )
    )


# ------------------------------------------------------------ SQL restatements

PARTITION_LOAD_SQL = """
WITH k AS (SELECT "partition", "key", count(*) AS n FROM sensor_messages WHERE "key" IS NOT NULL GROUP BY 1, 2),
top AS (SELECT "partition", count(*) AS distinct_keys, arg_min("key", (-n, "key")) AS top_key, max(n) AS top_n
        FROM k GROUP BY 1),
t AS (SELECT "partition", count(*) AS messages, count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
             min("offset") AS first_offset, max("offset") AS last_offset FROM sensor_messages GROUP BY 1)
SELECT t."partition", messages, null_keys, coalesce(distinct_keys, 0) AS distinct_keys,
       CAST(top_key AS VARCHAR) AS top_key, top_n AS top_key_messages, top_n / messages AS top_share,
       first_offset, last_offset
FROM t LEFT JOIN top ON t."partition" = top."partition"
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev
           FROM sensor_messages)
SELECT "partition", prev AS after_offset, "offset" AS before_offset, "offset" - prev - 1 AS missing
FROM o WHERE "offset" - prev > 1
"""


def _extended(spark: SparkSession, base: str) -> DataFrame:
    """Messages with their decoded reading, firmware and battery fields."""
    m = _parsed(spark, base, "timestamp", "value")
    return m.select(
        F.to_date("timestamp").alias("day"),
        decode_reading("value").alias("_r"),
        *wide_fields("value"),
    )


def firmware_rollout(spark: SparkSession, base: str) -> DataFrame:
    """Per firmware version and arrival day: reporting sensors, messages and
    readings the cleanse rules would reject, to follow a firmware rollout."""
    rows = _extended(spark, base).filter(F.col("fw").isNotNull()).select("day", "fw", "_r.*")
    return rows.groupBy("fw", "day").agg(
        F.count_distinct("sensor_id").alias("sensors"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~passes()).alias("rejected"),
    )


def battery_levels(spark: SparkSession, base: str) -> DataFrame:
    """Per payload sensor id and arrival day, the battery voltage reported in
    millivolts: readings carrying it, lowest, exact mean and highest."""
    rows = _extended(spark, base).filter(F.col("battery_mv").isNotNull()).select("day", "battery_mv", "_r.sensor_id")
    return (
        rows.groupBy("sensor_id", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("battery_mv").alias("min_mv"),
            *mean_parts(F.col("battery_mv").cast("double"), "avg_mv"),
            F.max("battery_mv").alias("max_mv"),
        )
        .select("sensor_id", "day", "readings", "min_mv", mean_result("avg_mv"), "max_mv")
    )
