"""Dashboard cards and reports over the stored minute metrics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.numeric import INPUT_SCALE, mean_parts, mean_result
from telemetra.operators import serving
from telemetra.operators.sequences import with_previous
from telemetra.plans.sqltext import mean_sql, percent_sql, utc_sql
from telemetra.session import use_utc
from telemetra.sources.tables import read_table

# Moment the dashboard cards are rendered for, unless given.
DEFAULT_AS_OF = datetime(2026, 2, 14, 11, 30)


def _metrics(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sensor_metrics")


def recent_metrics(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Card: every stored window of the last five minutes, newest first."""
    return serving.recent_metrics(_metrics(spark, base), as_of, timedelta(minutes=5))


def sensor_health(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Card: status totals and active share per sensor and location over the last hour."""
    return serving.sensor_health(_metrics(spark, base), as_of, timedelta(hours=1))


def location_trends(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Card: per minute and location over the last day, the mean of stored sensor means."""
    return serving.location_trends(_metrics(spark, base), as_of, timedelta(hours=24))


def location_trends_5min(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Card: the location trend in 5-minute buckets."""
    return serving.location_trends(_metrics(spark, base), as_of, timedelta(hours=24), bucket="5 minutes")


def hourly_location_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Minute metrics rolled up to hours per location, means weighted by each
    window's event count."""
    m = _metrics(spark, base)
    return (
        m.groupBy(F.date_trunc("hour", "window_start").alias("hour"), "location")
        .agg(
            F.count_distinct("sensor_id").alias("sensors"),
            F.sum("event_count").alias("events"),
            F.sum("active_count").alias("active"),
            *mean_parts("avg_temperature", "avg_temperature", weight="event_count"),
            F.max("max_temperature").alias("max_temperature"),
            *mean_parts("avg_humidity", "avg_humidity", weight="event_count"),
        )
        .select(
            "hour", "location", "sensors", "events", "active",
            mean_result("avg_temperature"), "max_temperature", mean_result("avg_humidity"),
        )
    )


def null_location_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Sensor minutes holding both a NULL-location and an empty-location row."""
    return (
        _metrics(spark, base)
        .groupBy("window_start", "sensor_id")
        .agg(
            F.count_if(F.col("location").isNull()).alias("null_rows"),
            F.count_if(F.col("location") == "").alias("empty_rows"),
        )
        .filter((F.col("null_rows") > 0) & (F.col("empty_rows") > 0))
    )


def restated_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per window day, how long after closing each stored window was written."""
    delay = F.unix_micros("_processed_at") - F.unix_micros("window_end")
    minute, day = 60_000_000, 86_400_000_000
    return (
        _metrics(spark, base)
        .withColumn("_d", delay)
        .groupBy(F.to_date("window_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.count_if(F.col("_d") <= 10 * minute).alias("within_10m"),
            F.count_if((F.col("_d") > 10 * minute) & (F.col("_d") <= day)).alias("within_1d"),
            F.count_if(F.col("_d") > day).alias("later"),
            F.count_if(F.col("_d") < 0).alias("before_close"),
            (F.max("_d") / F.lit(1e6)).alias("max_delay_s"),
        )
    )


# Ends of a gap from here on are interpolated as doubles.
LARGE = 1e20


def _interpolated(a: str, b: str, k: str, d: str):
    """a + (b - a) * k / d rounded half away from zero to 2 places: exactly, or as doubles
    if an end is infinite or too large for decimals."""
    unit = 10 ** INPUT_SCALE
    scaled_a = f"cast(cast(`{a}` as decimal(38,{INPUT_SCALE})) * {unit} as decimal(38,0))"
    scaled_b = f"cast(cast(`{b}` as decimal(38,{INPUT_SCALE})) * {unit} as decimal(38,0))"
    num = f"({scaled_a} * `{d}` + ({scaled_b} - {scaled_a}) * `{k}`)"
    den = f"(`{d}` * {10 ** (INPUT_SCALE - 2)})"
    expr = (
        f"CASE WHEN `{a}` IS NULL OR `{b}` IS NULL OR isnan(`{a}`) OR isnan(`{b}`) THEN CAST(NULL AS DOUBLE) "
        f"WHEN greatest(abs(`{a}`), abs(`{b}`)) >= {LARGE} THEN round(`{a}` + (`{b}` - `{a}`) * `{k}` / `{d}`, 2) "
        f"ELSE cast(cast(signum({num}) as bigint) * ((abs({num}) * 2 + {den}) div ({den} * 2)) as double) / 100 END"
    )
    return F.expr(expr)


def metrics_gap_fill(spark: SparkSession, base: str, max_gap_minutes: int = 10) -> DataFrame:
    """Linear interpolation of each (sensor, location) minute series across
    gaps of 2 to ``max_gap_minutes`` minutes, one row per missing minute."""
    m = _metrics(spark, base).filter(F.col("location").isNotNull())
    keys = ["sensor_id", "location"]
    series = m.groupBy(*keys, "window_start").agg(
        F.max_by(
            F.struct("avg_temperature", "avg_humidity"), F.struct("event_count", "_processed_at")
        ).alias("_v")
    ).select(*keys, "window_start", F.col("_v.avg_temperature").alias("t"), F.col("_v.avg_humidity").alias("h"))
    rows = with_previous(
        series, keys, ["window_start"], ["window_start", "t", "h"], F.date_trunc("day", "window_start")
    )
    dist = ((F.unix_micros("window_start") - F.unix_micros("prev_window_start")) / F.lit(60_000_000)).cast("long")
    gaps = rows.withColumn("_d", dist).filter(
        F.col("prev_window_start").isNotNull() & F.col("_d").between(2, max_gap_minutes)
        & ((F.unix_micros("window_start") - F.unix_micros("prev_window_start")) % F.lit(60_000_000) == 0)
    )
    filled = gaps.select(
        *keys, "prev_window_start", "prev_t", "prev_h", "t", "h", "_d",
        F.explode(F.sequence(F.lit(1), F.col("_d") - 1)).alias("_k"),
    )
    return filled.select(
        *keys,
        (F.col("prev_window_start") + F.make_interval(mins=F.col("_k"))).alias("window_start"),
        _interpolated("prev_t", "t", "_k", "_d").alias("avg_temperature"),
        _interpolated("prev_h", "h", "_k", "_d").alias("avg_humidity"),
    )


COUNT_COLUMNS = ("event_count", "active_count", "degraded_count", "offline_count")


def reconcile(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Windows whose stored counts disagree with a recomputation from the
    clean layer: missing, extra, repeated or different (NULL location
    matches only NULL)."""
    keys = ["window_start", "sensor_id", "location"]
    computed = (
        clean.groupBy(F.window("timestamp", "1 minute").start.alias("window_start"), "sensor_id", "location")
        .agg(F.count(F.lit(1)).alias("event_count"),
             *[F.count_if(F.col("status") == w).alias(f"{w}_count") for w in ("active", "degraded", "offline")])
        .select(*keys, *[F.col(c).alias(f"c_{c}") for c in COUNT_COLUMNS])
    )
    kept = stored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_copies"), *[F.max(c).alias(f"s_{c}") for c in COUNT_COLUMNS]
    )
    cond = None
    for k in keys:
        e = kept[k].eqNullSafe(computed[k])
        cond = e if cond is None else cond & e
    both = kept.join(computed, cond, "full_outer").select(
        *[F.coalesce(kept[k], computed[k]).alias(k) for k in keys],
        "_copies", *[f"s_{c}" for c in COUNT_COLUMNS], *[f"c_{c}" for c in COUNT_COLUMNS],
        kept["window_start"].isNotNull().alias("_stored"), computed["window_start"].isNotNull().alias("_computed"),
    )
    differs = None
    for c in COUNT_COLUMNS:
        d = ~F.col(f"s_{c}").eqNullSafe(F.col(f"c_{c}"))
        differs = d if differs is None else differs | d
    state = (
        F.when(~F.col("_stored"), F.lit("missing"))
        .when(~F.col("_computed"), F.lit("extra"))
        .when(F.col("_copies") > 1, F.lit("repeated"))
        .when(differs, F.lit("differs"))
    )
    return both.withColumn("state", state).filter(F.col("state").isNotNull()).select(
        *keys, "state", F.col("s_event_count").alias("stored_events"), F.col("c_event_count").alias("computed_events")
    )


def metrics_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Stored windows that are missing, extra, repeated or different from a recount."""
    use_utc(spark)
    return reconcile(_metrics(spark, base), read_table(spark, base, "sensor_clean"))


# ------------------------------------------------------------ SQL restatements
# Plain DuckDB restatements of the cards above, over the stored tables.

RECENT_METRICS_SQL = f"""
SELECT sensor_id, location, avg_temperature, avg_humidity, event_count, {utc_sql('window_start')} AS window_start
FROM sensor_metrics
WHERE {utc_sql('window_start')} >= TIMESTAMP '2026-02-14 11:25:00'
ORDER BY window_start DESC
"""

SENSOR_HEALTH_SQL = f"""
SELECT sensor_id, location,
       CAST(sum(active_count) AS BIGINT) AS active_count,
       CAST(sum(degraded_count) AS BIGINT) AS degraded_count,
       CAST(sum(offline_count) AS BIGINT) AS offline_count,
       CAST(sum(event_count) AS BIGINT) AS total_event_count,
       {percent_sql('sum(active_count)', 'sum(event_count)')} AS health_pct
FROM sensor_metrics
WHERE {utc_sql('window_start')} >= TIMESTAMP '2026-02-14 10:30:00'
GROUP BY sensor_id, location
ORDER BY health_pct ASC NULLS LAST
"""

LOCATION_TRENDS_SQL = f"""
SELECT {utc_sql('window_start')} AS window_start, location,
       {mean_sql('avg_temperature')} AS avg_temperature,
       {mean_sql('avg_humidity')} AS avg_humidity
FROM sensor_metrics
WHERE {utc_sql('window_start')} >= TIMESTAMP '2026-02-13 11:30:00'
GROUP BY 1, 2
ORDER BY 1, 2 NULLS LAST
"""

LOCATION_TRENDS_5MIN_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, {utc_sql('window_start')}) AS bucket_start, location,
       {mean_sql('avg_temperature')} AS avg_temperature,
       {mean_sql('avg_humidity')} AS avg_humidity
FROM sensor_metrics
WHERE {utc_sql('window_start')} >= TIMESTAMP '2026-02-13 11:30:00'
GROUP BY 1, 2
ORDER BY 1, 2 NULLS LAST
"""

HOURLY_LOCATION_METRICS_SQL = f"""
SELECT date_trunc('hour', {utc_sql('window_start')}) AS hour, location,
       count(DISTINCT sensor_id) AS sensors,
       CAST(sum(event_count) AS BIGINT) AS events,
       CAST(sum(active_count) AS BIGINT) AS active,
       {mean_sql('avg_temperature', 'event_count')} AS avg_temperature,
       CASE WHEN bool_or(isnan(max_temperature)) THEN 'NaN'::DOUBLE ELSE max(max_temperature) END AS max_temperature,
       {mean_sql('avg_humidity', 'event_count')} AS avg_humidity
FROM sensor_metrics
GROUP BY 1, 2
"""

NULL_LOCATION_COLLISIONS_SQL = f"""
SELECT {utc_sql('window_start')} AS window_start, sensor_id,
       count(*) FILTER (WHERE location IS NULL) AS null_rows,
       count(*) FILTER (WHERE location = '') AS empty_rows
FROM sensor_metrics
GROUP BY 1, 2
HAVING null_rows > 0 AND empty_rows > 0
"""

RESTATED_WINDOWS_SQL = f"""
WITH d AS (
  SELECT CAST({utc_sql('window_start')} AS DATE) AS day,
         epoch_us(_processed_at) - epoch_us(window_end) AS delay
  FROM sensor_metrics)
SELECT day, count(*) AS windows,
       count(*) FILTER (WHERE delay <= 600000000) AS within_10m,
       count(*) FILTER (WHERE delay > 600000000 AND delay <= 86400000000) AS within_1d,
       count(*) FILTER (WHERE delay > 86400000000) AS later,
       count(*) FILTER (WHERE delay < 0) AS before_close,
       max(delay) / 1e6 AS max_delay_s
FROM d GROUP BY day
"""


def metrics_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor of the clean layer, how far its newest stored minute window
    trails its newest reading, to alert when aggregation stalls.

    Readings and windows stamped after the run that wrote them (sensor clock
    faults) are left out. ``behind_s`` is the newest reading's time minus the
    newest window's end in seconds, NULL when the sensor has no stored window.
    """
    use_utc(spark)
    clean = read_table(spark, base, "sensor_clean").filter(F.col("timestamp") <= F.col("_processed_at"))
    last_reading = clean.groupBy("sensor_id").agg(F.max("timestamp").alias("last_reading"))
    windows = _metrics(spark, base).filter(F.col("window_start") <= F.col("_processed_at"))
    last_window = windows.groupBy("sensor_id").agg(F.max("window_end").alias("last_window_end"))
    joined = last_reading.join(last_window, "sensor_id", "left")
    return joined.select(
        "sensor_id", "last_reading", "last_window_end",
        ((F.unix_micros("last_reading") - F.unix_micros("last_window_end")) / F.lit(1e6)).alias("behind_s"),
    )


METRICS_FRESHNESS_SQL = f"""
WITH r AS (SELECT sensor_id, max({utc_sql('timestamp')}) AS last_reading FROM sensor_clean
           WHERE "timestamp" <= _processed_at GROUP BY 1),
w AS (SELECT sensor_id, max({utc_sql('window_end')}) AS last_window_end FROM sensor_metrics
      WHERE window_start <= _processed_at GROUP BY 1)
SELECT r.sensor_id, last_reading, last_window_end,
       (epoch_us(last_reading) - epoch_us(last_window_end)) / 1e6 AS behind_s
FROM r LEFT JOIN w ON r.sensor_id = w.sensor_id
"""

METRICS_RECONCILIATION_SQL = f"""
WITH c AS (
  SELECT date_trunc('minute', {utc_sql('"timestamp"')}) AS window_start, sensor_id, location,
         count(*) AS event_count,
         count(*) FILTER (WHERE status = 'active') AS active_count,
         count(*) FILTER (WHERE status = 'degraded') AS degraded_count,
         count(*) FILTER (WHERE status = 'offline') AS offline_count
  FROM sensor_clean GROUP BY 1, 2, 3),
s AS (
  SELECT {utc_sql('window_start')} AS window_start, sensor_id, location, count(*) AS copies,
         max(event_count) AS event_count, max(active_count) AS active_count,
         max(degraded_count) AS degraded_count, max(offline_count) AS offline_count
  FROM sensor_metrics GROUP BY 1, 2, 3),
j AS (
  SELECT coalesce(s.window_start, c.window_start) AS window_start, coalesce(s.sensor_id, c.sensor_id) AS sensor_id,
         CASE WHEN s.sensor_id IS NULL THEN c.location ELSE s.location END AS location,
         CASE WHEN s.sensor_id IS NULL THEN 'missing'
              WHEN c.sensor_id IS NULL THEN 'extra'
              WHEN s.copies > 1 THEN 'repeated'
              WHEN s.event_count IS DISTINCT FROM c.event_count OR s.active_count IS DISTINCT FROM c.active_count
                OR s.degraded_count IS DISTINCT FROM c.degraded_count
                OR s.offline_count IS DISTINCT FROM c.offline_count THEN 'differs' END AS state,
         s.event_count AS stored_events, c.event_count AS computed_events
  FROM s FULL OUTER JOIN c ON s.window_start = c.window_start AND s.sensor_id = c.sensor_id
                           AND s.location IS NOT DISTINCT FROM c.location)
SELECT * FROM j WHERE state IS NOT NULL
"""

METRICS_GAP_FILL_SQL = f"""
WITH r AS (
  SELECT sensor_id, location, {utc_sql('window_start')} AS window_start,
         arg_max(avg_temperature, (event_count, _processed_at)) AS t,
         arg_max(avg_humidity, (event_count, _processed_at)) AS h
  FROM sensor_metrics WHERE location IS NOT NULL GROUP BY 1, 2, 3),
p AS (
  SELECT *, lag(window_start) OVER w AS a_at, lag(t) OVER w AS a_t, lag(h) OVER w AS a_h
  FROM r WINDOW w AS (PARTITION BY sensor_id, location ORDER BY window_start)),
g AS (
  SELECT *, (epoch_us(window_start) - epoch_us(a_at)) // 60000000 AS d FROM p
  WHERE a_at IS NOT NULL AND (epoch_us(window_start) - epoch_us(a_at)) % 60000000 = 0
    AND (epoch_us(window_start) - epoch_us(a_at)) // 60000000 BETWEEN 2 AND 10),
f AS (SELECT g.*, k FROM g, range(1, 10) AS s(k) WHERE k < d)
SELECT sensor_id, location, a_at + to_minutes(k) AS window_start,
  CASE WHEN a_t IS NULL OR t IS NULL OR isnan(a_t) OR isnan(t) THEN NULL ELSE
    CAST(sign(CAST(round(a_t * 1000000) AS HUGEINT) * d + (CAST(round(t * 1000000) AS HUGEINT) - CAST(round(a_t * 1000000) AS HUGEINT)) * k)
      * ((2 * abs(CAST(round(a_t * 1000000) AS HUGEINT) * d + (CAST(round(t * 1000000) AS HUGEINT) - CAST(round(a_t * 1000000) AS HUGEINT)) * k) + d * 10000)
         // (2 * d * 10000)) AS DOUBLE) / 100 END AS avg_temperature,
  CASE WHEN a_h IS NULL OR h IS NULL OR isnan(a_h) OR isnan(h) THEN NULL ELSE
    CAST(sign(CAST(round(a_h * 1000000) AS HUGEINT) * d + (CAST(round(h * 1000000) AS HUGEINT) - CAST(round(a_h * 1000000) AS HUGEINT)) * k)
      * ((2 * abs(CAST(round(a_h * 1000000) AS HUGEINT) * d + (CAST(round(h * 1000000) AS HUGEINT) - CAST(round(a_h * 1000000) AS HUGEINT)) * k) + d * 10000)
         // (2 * d * 10000)) AS DOUBLE) / 100 END AS avg_humidity
FROM f
"""
