"""Reports that account for rows and readings over time: what became of landed rows, which
late rows restated a window, incidents, and long-term health and calibration."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import spec
from telemetra.functions.numeric import percent
from telemetra.functions.rules import passes
from telemetra.operators.dedup import arrival_order
from telemetra.operators.sequences import HEAVY_ROWS, TIME_BUCKET, segment_starts, with_previous, with_time_bucket
from telemetra.plans.sqltext import percent_sql, utc_sql, valid_sql
from telemetra.session import use_utc
from telemetra.sources.tables import read_table

KEY = list(spec.IDENTITY)


# ---------------------------------------------------------------------- fates

def row_fates(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per landing day, how many raw rows were rejected, already stored, repeated or added.

    Valid rows are counted by reading and day first. Of a reading that isn't stored, the
    day of the first row to arrive adds one, and all its other rows are repeats."""
    raw = raw.withColumn("day", F.to_date("_ingested_at"))
    rejected = raw.groupBy("day").agg(F.count(F.lit(1)).alias("landed"), F.count_if(~passes()).alias("rejected"))
    first = F.min(F.struct(*arrival_order(raw), "day")).alias("first")
    readings = raw.where(passes()).groupBy(*KEY, "day").agg(F.count(F.lit(1)).alias("rows"), first)
    days = readings.groupBy(*KEY).agg(F.collect_list(F.struct("day", "rows")).alias("days"), F.min("first").alias("first"))
    stored = clean.select(*KEY, F.lit(True).alias("stored")).join(days.select(*KEY), KEY, "left_semi").distinct()
    fates = days.join(stored, KEY, "left").select(F.coalesce("stored", F.lit(False)).alias("stored"), F.col("first.day").alias("first"), F.inline("days"))
    adds = ~F.col("stored") & (F.col("day") == F.col("first"))
    counted = fates.groupBy("day").agg(
        F.sum(F.when(F.col("stored"), F.col("rows")).otherwise(0)).alias("already_stored"),
        F.sum(F.when(~F.col("stored"), F.col("rows") - adds.cast("int")).otherwise(0)).alias("repeated"),
        F.count_if(adds).alias("added"),
    )
    rest = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("already_stored", "repeated", "added")]
    return rejected.join(counted, "day", "left").select("day", "landed", "rejected", *rest)


def landed_row_fates(spark: SparkSession, base: str) -> DataFrame:
    """What became of every stored raw row, by landing day."""
    use_utc(spark)
    return row_fates(read_table(spark, base, "sensor_raw"), read_table(spark, base, "sensor_clean"))


# ---------------------------------------------------------------- restatements

FIRST_REFRESH, SECOND_REFRESH = datetime(2026, 2, 9), datetime(2026, 2, 14)


def late_rows(clean: DataFrame, first: datetime, second: datetime) -> DataFrame:
    """Clean rows that were written between two metric refreshes into minute windows that
    had ended before the first, with the windows' counts at both."""
    first, second = F.lit(first).cast("timestamp"), F.lit(second).cast("timestamp")
    start = F.date_trunc("minute", "timestamp")
    rows = clean.withColumn("window_start", start).where(F.col("_processed_at") <= second)
    rows = rows.where(F.col("window_start") + F.expr("interval 1 minute") <= first)
    late = rows.where(F.col("_processed_at") > first)
    counts = rows.groupBy("window_start", "sensor_id", F.col("location").alias("at")).agg(
        F.count_if(F.col("_processed_at") <= first).alias("events_before"), F.count(F.lit(1)).alias("events_after"))
    counts = counts.where("events_after > events_before").withColumnRenamed("sensor_id", "id").withColumnRenamed("window_start", "start")
    same = (F.col("window_start") == F.col("start")) & (F.col("sensor_id") == F.col("id")) & F.col("location").eqNullSafe(F.col("at"))
    return late.join(counts, same).select("window_start", "events_before", "events_after", *spec.READING_COLUMNS, "_processed_at")


def late_window_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Late rows behind the windows that changed between two refreshes five days apart."""
    use_utc(spark)
    return late_rows(read_table(spark, base, "sensor_clean"), FIRST_REFRESH, SECOND_REFRESH)


# ------------------------------------------------------------------- incidents

FAULTS = ("degraded", "offline")


def status_incidents(spark: SparkSession, base: str, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Runs of degraded or offline readings of each sensor, up to the next active one."""
    use_utc(spark)
    rows = read_table(spark, base, "sensor_clean").where(F.col("status").isin("active", *FAULTS))
    rows = rows.select(*KEY, "status", F.col("status").isin(*FAULTS).alias("fault"))
    rows = with_time_bucket(rows, ["sensor_id"], "timestamp", heavy_rows)
    opens = lambda before, now: ~before["fault"].eqNullSafe(now["fault"])
    runs = segment_starts(rows, ["sensor_id"], "timestamp", ["fault"], opens, F.col(TIME_BUCKET), "started_at").where("fault")
    incidents = runs.groupBy("sensor_id", "started_at").agg(
        F.max("timestamp").alias("last_fault_at"), F.count(F.lit(1)).alias("readings"), F.count_if(F.col("status") == "offline").alias("offline_readings"))
    followed = with_previous(rows, ["sensor_id"], ["timestamp"], ["timestamp", "fault"], F.col(TIME_BUCKET)).where("prev_fault and not fault")
    recovered = followed.select("sensor_id", F.col("prev_timestamp").alias("last_fault_at"), F.col("timestamp").alias("recovered_at"))
    return incidents.join(recovered, ["sensor_id", "last_fault_at"], "left").select(
        "sensor_id", "started_at", "last_fault_at", "recovered_at", "readings", "offline_readings")


# ----------------------------------------------------------------- long trends

def sensor_health_history(spark: SparkSession, base: str) -> DataFrame:
    """Status counts and active share per day and sensor from the stored metrics."""
    use_utc(spark)
    sums = [F.sum(c).alias(c) for c in ("active_count", "degraded_count", "offline_count")]
    days = read_table(spark, base, "sensor_metrics").groupBy(F.to_date("window_start").alias("day"), "sensor_id")
    return days.agg(*sums, F.sum("event_count").alias("total_event_count")).withColumn("health_pct", percent("active_count", "total_event_count"))


MEASURES = ("temperature", "humidity", "pressure", "ph")


def calibration_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per day, location and sensor, its mean measures beside those of the other sensors
    there, over the hours in which both have reported.

    Readings are averaged by hour first, so a busy sensor weighs no more than others and
    only a row a sensor and hour is compared. The others' mean is the hour's sum without
    the sensor's own value."""
    use_utc(spark)
    rows = read_table(spark, base, "sensor_clean").where("location <> ''")
    finite = F.when(~F.isnan("temperature") & (F.abs("temperature") != float("inf")), F.col("temperature"))
    hours = rows.withColumn("temperature", finite).groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "location", "sensor_id").agg(
        *(F.avg(m).alias(m) for m in MEASURES))
    sums = [x for m in MEASURES for x in (F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}"))]
    both = hours.join(hours.groupBy("hour", "location").agg(*sums), ["hour", "location"]).where("n_ph > 1")
    for m in MEASURES:
        compared = F.col(m).isNotNull() & (F.col(f"n_{m}") > 1)
        both = both.withColumn(f"others_{m}", F.when(compared, (F.col(f"sum_{m}") - F.col(m)) / (F.col(f"n_{m}") - 1)))
        both = both.withColumn(m, F.when(compared, F.col(m)))
    means = [F.avg(c).alias(c) for m in MEASURES for c in (m, f"others_{m}")]
    return both.groupBy(F.to_date("hour").alias("day"), "location", "sensor_id").agg(F.count(F.lit(1)).alias("hours_compared"), *means)


# ------------------------------------------------------------ SQL restatements

_TIME = utc_sql('"timestamp"')

LANDED_ROW_FATES_SQL = f"""
WITH r AS (
  SELECT *, CAST({utc_sql('_ingested_at')} AS DATE) AS day, {valid_sql()} AS valid,
         EXISTS (SELECT 1 FROM sensor_clean c WHERE c.sensor_id = sensor_raw.sensor_id AND c."timestamp" = sensor_raw."timestamp") AS stored
  FROM sensor_raw),
f AS (
  SELECT day, CASE WHEN NOT valid THEN 'rejected' WHEN stored THEN 'already_stored'
    WHEN row_number() OVER (PARTITION BY valid, sensor_id, "timestamp" ORDER BY _kafka_partition NULLS LAST,
                            _kafka_offset NULLS LAST, _ingested_at) = 1 THEN 'added' ELSE 'repeated' END AS fate
  FROM r)
SELECT day, count(*) AS landed, {', '.join(f"count(*) FILTER (WHERE fate = '{x}') AS {x}" for x in ('rejected', 'already_stored', 'repeated', 'added'))}
FROM f GROUP BY day
"""

LATE_WINDOW_ALERTS_SQL = f"""
WITH r AS (
  SELECT *, date_trunc('minute', {_TIME}) AS window_start, {utc_sql('_processed_at')} AS written FROM sensor_clean),
c AS (
  SELECT *, count(*) FILTER (WHERE written <= TIMESTAMP '{FIRST_REFRESH}') OVER w AS events_before, count(*) OVER w AS events_after
  FROM r WHERE written <= TIMESTAMP '{SECOND_REFRESH}' AND window_start + INTERVAL 1 MINUTE <= TIMESTAMP '{FIRST_REFRESH}'
  WINDOW w AS (PARTITION BY window_start, sensor_id, location))
SELECT window_start, events_before, events_after, sensor_id, {_TIME} AS "timestamp", temperature, humidity, pressure, ph, location,
       status, written AS _processed_at
FROM c WHERE written > TIMESTAMP '{FIRST_REFRESH}'
"""

STATUS_INCIDENTS_SQL = f"""
WITH r AS (SELECT sensor_id, {_TIME} AS t, status, status <> 'active' AS fault FROM sensor_clean WHERE status IN ('active', 'degraded', 'offline')),
o AS (SELECT *, count(*) FILTER (WHERE NOT fault) OVER (PARTITION BY sensor_id ORDER BY t) AS recoveries,
             min(t) FILTER (WHERE NOT fault) OVER (PARTITION BY sensor_id ORDER BY t ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_active
      FROM r)
SELECT sensor_id, min(t) AS started_at, max(t) AS last_fault_at, min(next_active) AS recovered_at, count(*) AS readings,
       count(*) FILTER (WHERE status = 'offline') AS offline_readings
FROM o WHERE fault GROUP BY sensor_id, recoveries
"""

SENSOR_HEALTH_HISTORY_SQL = f"""
SELECT CAST({utc_sql('window_start')} AS DATE) AS day, sensor_id, CAST(sum(active_count) AS BIGINT) AS active_count,
       CAST(sum(degraded_count) AS BIGINT) AS degraded_count, CAST(sum(offline_count) AS BIGINT) AS offline_count,
       CAST(sum(event_count) AS BIGINT) AS total_event_count, {percent_sql('CAST(sum(active_count) AS BIGINT)', 'CAST(sum(event_count) AS BIGINT)')} AS health_pct
FROM sensor_metrics GROUP BY 1, 2
"""

CALIBRATION_DRIFT_SQL = f"""
WITH h AS (
  SELECT date_trunc('hour', {_TIME}) AS hour, location, sensor_id, avg(humidity) AS humidity, avg(pressure) AS pressure, avg(ph) AS ph,
         avg(temperature) FILTER (WHERE isfinite(temperature)) AS temperature
  FROM sensor_clean WHERE location <> '' GROUP BY 1, 2, 3),
o AS (
  SELECT a.hour, a.location, a.sensor_id, {', '.join(f'any_value(a.{m}) AS {m}, avg(b.{m}) AS others_{m}' for m in MEASURES)}
  FROM h a JOIN h b ON a.hour = b.hour AND a.location = b.location AND a.sensor_id <> b.sensor_id GROUP BY 1, 2, 3)
SELECT CAST(hour AS DATE) AS day, location, sensor_id, count(*) AS hours_compared,
       avg(temperature) FILTER (WHERE others_temperature IS NOT NULL) AS temperature,
       avg(others_temperature) FILTER (WHERE temperature IS NOT NULL) AS others_temperature,
       {', '.join(f'avg({m}) AS {m}, avg(others_{m}) AS others_{m}' for m in MEASURES[1:])}
FROM o GROUP BY 1, 2, 3
"""
