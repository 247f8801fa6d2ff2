"""Per-sensor behaviour over consecutive clean readings: gaps, flatlines,
status changes, activity sessions and smoothed temperature.

All of them read each reading's predecessor through the bucketed sequence
operators, so the work of one sensor is spread over its hours of data.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.numeric import finite
from telemetra.operators.sequences import (
    HEAVY_ROWS, TIME_BUCKET, segment_starts, with_previous, with_time_bucket,
)
from telemetra.session import use_utc
from telemetra.sources.tables import read_table

# The pandas function below travels to executors by value, so workers need
# only pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = ["sensor_id"]
ORDER = ["timestamp"]


def _clean(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sensor_clean").filter(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())


def _micros_between(a: str, b: str):
    return F.unix_micros(F.col(b)) - F.unix_micros(F.col(a))


def _bucketed(df: DataFrame, heavy_rows: int) -> DataFrame:
    return with_time_bucket(df, KEY, "timestamp", heavy_rows)


def reading_gaps(spark: SparkSession, base: str, min_gap_s: int = 15 * 60, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Every pair of consecutive readings of a sensor more than ``min_gap_s`` apart."""
    rows = with_previous(_bucketed(_clean(spark, base).select("sensor_id", "timestamp"), heavy_rows), KEY, ORDER,
                         ["timestamp"], F.col(TIME_BUCKET))
    gap = _micros_between("prev_timestamp", "timestamp")
    return rows.filter(gap > F.lit(min_gap_s * 1_000_000)).select(
        "sensor_id",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        (gap / F.lit(1e6)).alias("gap_s"),
    )


def status_transitions(spark: SparkSession, base: str, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Status changes between consecutive readings; NULL equals only NULL."""
    rows = with_previous(
        _bucketed(_clean(spark, base).select("sensor_id", "timestamp", "status"), heavy_rows), KEY, ORDER,
        ["timestamp", "status"], F.col(TIME_BUCKET),
    )
    has_prev = F.col("prev_timestamp").isNotNull()
    changed = has_prev & ~F.col("status").eqNullSafe(F.col("prev_status"))

    def into(word):
        return has_prev & (F.col("status") == word) & ~F.col("prev_status").eqNullSafe(F.lit(word))

    return rows.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(changed).alias("transitions"),
        F.count_if(F.coalesce(into("offline"), F.lit(False))).alias("to_offline"),
        F.count_if(F.coalesce(into("degraded"), F.lit(False))).alias("to_degraded"),
    )


def stuck_sensors(spark: SparkSession, base: str, min_run: int = 20, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Runs of at least ``min_run`` consecutive readings with one exact finite
    temperature; a NULL or NaN temperature ends a run and joins none."""
    rows = _bucketed(_clean(spark, base).select("sensor_id", "timestamp", finite("temperature").alias("t")), heavy_rows)

    def opens(prev, cur):
        return cur["t"].isNotNull() & (prev["t"].isNull() | (prev["t"] != cur["t"]))

    rows = segment_starts(rows, KEY, "timestamp", ["t"], opens, F.col(TIME_BUCKET), "run_start")
    return (
        rows.filter(F.col("t").isNotNull())
        .groupBy("sensor_id", "run_start")
        .agg(F.max("timestamp").alias("run_end"), F.count(F.lit(1)).alias("readings"), F.first("t").alias("temperature"))
        .filter(F.col("readings") >= min_run)
    )


def sessions(clean: DataFrame, gap_s: int = 300, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Activity sessions: a new one starts at the first reading and after any
    silence of ``gap_s`` seconds or more."""
    rows = _bucketed(clean.select("sensor_id", "timestamp", "status"), heavy_rows)

    def opens(prev, cur):
        return prev["timestamp"].isNull() | (
            F.unix_micros(cur["timestamp"]) - F.unix_micros(prev["timestamp"]) >= F.lit(gap_s * 1_000_000)
        )

    rows = segment_starts(rows, KEY, "timestamp", ["timestamp"], opens, F.col(TIME_BUCKET), "session_start")
    return rows.groupBy("sensor_id", "session_start").agg(
        F.max("timestamp").alias("last_reading"),
        F.count(F.lit(1)).alias("readings"),
        (F.count_if(F.col("status") == "active") / F.count(F.lit(1))).cast("double").alias("active_share"),
    )


def session_activity(spark: SparkSession, base: str) -> DataFrame:
    """Activity sessions of every sensor in the clean layer."""
    return sessions(_clean(spark, base))


# ---------------------------------------------------------------- smoothing

ALPHA = 0.2
# Rows per chunk of one sensor-hour, fewer if decay ** -rows would leave the doubles.
CHUNK_ROWS = 1000
# A part of the value that has decayed to this share is below the last bit of a double.
NEGLIGIBLE = 1e-20


def _hour_inputs(pdf: pd.DataFrame) -> pd.DataFrame:
    """Smoothed value entering each hour of one sensor (one row per hour with
    a usable reading), composing the hour maps e_out = decay * e_in + offset
    in time order; the sensor's first usable reading seeds the value."""
    pdf = pdf.sort_values("_bucket")
    e = np.nan
    entering = []
    for decay, offset, seed in zip(pdf["decay"], pdf["offset"], pdf["seed"]):
        entering.append(e)
        e = decay * (seed if np.isnan(e) else e) + offset
    return pd.DataFrame({"sensor_id": pdf["sensor_id"], "_bucket": pdf["_bucket"], "e_in": entering})


def ewma(clean: DataFrame, alpha: float = ALPHA, chunk_rows: int = CHUNK_ROWS, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Exponentially weighted temperature per sensor in time order, for an ``alpha``
    between 0 and 1, both excluded.

    The recurrence e = alpha * t + (1 - alpha) * e is affine, so work splits
    by sensor-hour (one-second buckets inside a heavy hour) and never gathers
    a sensor on one task:

    1. rows of a sensor-hour are cut into chunks of ``chunk_rows``; window sums
       smooth each chunk from zero;
    2. the chunk maps of an hour are composed in the JVM: the hour's map from
       suffix counts, and each chunk's entering value from the preceding
       usable chunks whose part has not yet decayed to nothing;
    3. only the hour maps, one row per sensor-hour, are folded in order per
       sensor in pandas;
    4. every row is then valued from its chunk's entering value.

    NULL and NaN temperatures leave the value unchanged; it is NULL until the
    sensor's first usable temperature.
    """
    decay = 1.0 - alpha
    chunk_rows = max(1, min(chunk_rows, int(-600 / math.log(decay))))
    # Every usable chunk has one usable reading or more.
    lookback = math.ceil(math.log(NEGLIGIBLE) / math.log(decay))
    keys = ["sensor_id", "_bucket"]
    rows = with_time_bucket(
        clean.select("sensor_id", "timestamp", finite("temperature").alias("t")), KEY, "timestamp", heavy_rows
    ).withColumnRenamed(TIME_BUCKET, "_bucket")
    by_hour = Window.partitionBy(*keys).orderBy("timestamp")
    rows = rows.withColumn("_chunk", F.floor((F.row_number().over(by_hour) - 1) / chunk_rows))
    upto = Window.partitionBy(*keys, "_chunk").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    usable = F.col("t").isNotNull()
    rows = (
        rows.withColumn("_k", F.sum(usable.cast("int")).over(upto))
        .withColumn("_s", F.sum(F.when(usable, alpha * F.col("t") * F.pow(F.lit(decay), -F.col("_k")))).over(upto))
        .withColumn("_first", F.first("t", ignorenulls=True).over(upto))
    )
    # Chunk maps from zero: decay ** n and offset b; n > 0 chunks only.
    chunks = (
        rows.groupBy(*keys, "_chunk")
        .agg(
            F.max("_k").alias("n"),
            F.max_by(F.coalesce("_s", F.lit(0.0)) * F.pow(F.lit(decay), F.col("_k")), "timestamp").alias("b"),
            F.min_by("t", F.when(usable, F.col("timestamp"))).alias("seed"),
        )
        .filter(F.col("n") > 0)
    )
    in_hour = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = chunks.withColumn("k_end", F.sum("n").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = chunks.withColumn("k_start", F.col("k_end") - F.col("n"))
    chunks = chunks.withColumn(
        "_before", F.collect_list(F.struct("b", "k_end")).over(in_hour.rowsBetween(-lookback, -1))
    ).withColumn(
        "inner_in",
        F.aggregate("_before", F.lit(0.0),
                    lambda acc, c: acc + c["b"] * F.pow(F.lit(decay), F.col("k_start") - c["k_end"])),
    )
    hours = chunks.groupBy(*keys).agg(
        F.pow(F.lit(decay), F.sum("n")).alias("decay"),
        F.max_by(F.col("inner_in") * F.pow(F.lit(decay), F.col("n")) + F.col("b"), "_chunk").alias("offset"),
        F.min_by("seed", "_chunk").alias("seed"),
    )
    # Hours without a usable reading pass the value through (decay 1, offset 0).
    every_hour = rows.select(*keys).distinct().join(hours, keys, "left").select(
        *keys, F.coalesce("decay", F.lit(1.0)).alias("decay"), F.coalesce("offset", F.lit(0.0)).alias("offset"),
        F.coalesce("seed", F.lit(float("nan"))).alias("seed"),
    )
    entering = every_hour.groupBy("sensor_id").applyInPandas(
        _hour_inputs, "sensor_id string, _bucket timestamp, e_in double"
    )
    # With no usable reading before the hour, the hour's first reading seeds
    # it; the first usable chunk of such an hour then enters with no value.
    history = F.when(~F.isnan("e_in"), F.col("e_in"))
    seeded = F.when(history.isNull() & (F.col("k_start") == 0), F.lit(None)).otherwise(
        F.coalesce(history, F.col("hour_seed")) * F.pow(F.lit(decay), F.col("k_start")) + F.col("inner_in")
    )
    chunk_in = chunks.join(hours.select(*keys, F.col("seed").alias("hour_seed")), keys).join(entering, keys).select(
        *keys, "_chunk", seeded.alias("chunk_in"),
    )
    # Chunks without a usable reading take the value left by the chunks before.
    joined = rows.join(chunk_in, [*keys, "_chunk"], "left")
    carry = Window.partitionBy(*keys).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    joined = joined.withColumn("_prev_out", F.last(
        F.when(F.col("_k") > 0, F.pow(F.lit(decay), F.col("_k")) * (F.coalesce("chunk_in", "_first") + F.col("_s"))),
        ignorenulls=True).over(carry))
    hour_in = entering.select(*keys, F.when(~F.isnan("e_in"), F.col("e_in")).alias("hour_in"))
    joined = joined.join(hour_in, keys, "left")
    # From the chunk's first usable reading on, the value follows from the
    # chunk's entering value (or, with no history, its first reading); before
    # it, the value is whatever entered: the chunk's, the preceding rows' in
    # this bucket (chunks without usable readings) or the bucket's.
    value = F.when(
        F.col("_k") > 0,
        F.pow(F.lit(decay), F.col("_k")) * (F.coalesce(F.col("chunk_in"), F.col("_first")) + F.col("_s")),
    ).otherwise(F.coalesce(F.col("chunk_in"), F.col("_prev_out"), F.col("hour_in")))
    return joined.select("sensor_id", "timestamp", value.alias("ewma"))


def ewma_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed temperature after every clean reading, per sensor."""
    return ewma(_clean(spark, base))



# ------------------------------------------------------------ SQL restatements
# Plain DuckDB restatements with unpartitioned-by-time window functions.

READING_GAPS_SQL = """
WITH r AS (
  SELECT sensor_id, ("timestamp" AT TIME ZONE 'UTC') AS ts,
         lag("timestamp" AT TIME ZONE 'UTC') OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS prev
  FROM sensor_clean)
SELECT sensor_id, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_s
FROM r WHERE epoch_us(ts) - epoch_us(prev) > 900000000
"""

STATUS_TRANSITIONS_SQL = """
WITH r AS (
  SELECT sensor_id, status, row_number() OVER w AS pos, lag(status) OVER w AS prev
  FROM sensor_clean WINDOW w AS (PARTITION BY sensor_id ORDER BY "timestamp"))
SELECT sensor_id, count(*) AS readings,
       count(*) FILTER (WHERE pos > 1 AND status IS DISTINCT FROM prev) AS transitions,
       count(*) FILTER (WHERE pos > 1 AND status = 'offline' AND prev IS DISTINCT FROM 'offline') AS to_offline,
       count(*) FILTER (WHERE pos > 1 AND status = 'degraded' AND prev IS DISTINCT FROM 'degraded') AS to_degraded
FROM r GROUP BY sensor_id
"""

STUCK_SENSORS_SQL = """
WITH r AS (
  SELECT sensor_id, ("timestamp" AT TIME ZONE 'UTC') AS ts,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS t
  FROM sensor_clean),
s AS (
  SELECT *, CASE WHEN t IS NOT NULL AND (lag(t) OVER w IS NULL OR lag(t) OVER w <> t) THEN 1 ELSE 0 END AS start
  FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
g AS (
  SELECT *, sum(start) OVER (PARTITION BY sensor_id ORDER BY ts) AS run FROM s)
SELECT sensor_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS readings, any_value(t) AS temperature
FROM g WHERE t IS NOT NULL GROUP BY sensor_id, run HAVING count(*) >= 20
"""

SESSION_ACTIVITY_SQL = """
WITH r AS (
  SELECT sensor_id, ("timestamp" AT TIME ZONE 'UTC') AS ts, status,
         CASE WHEN lag("timestamp") OVER w IS NULL
                   OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) >= 300000000 THEN 1 ELSE 0 END AS start
  FROM sensor_clean WINDOW w AS (PARTITION BY sensor_id ORDER BY "timestamp")),
g AS (SELECT *, sum(start) OVER (PARTITION BY sensor_id ORDER BY ts) AS session FROM r)
SELECT sensor_id, min(ts) AS session_start, max(ts) AS last_reading, count(*) AS readings,
       count(*) FILTER (WHERE status = 'active') / count(*) AS active_share
FROM g GROUP BY sensor_id, session
"""
