"""Data-quality reports over the raw layer and the dead-letter output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.codec import payload_text
from telemetra.functions.numeric import percent
from telemetra.functions.rules import failed_rules, passes
from telemetra.operators.quality import with_failures
from telemetra.operators.serving import as_of
from telemetra.plans.sqltext import percent_sql, valid_sql
from telemetra.session import use_utc
from telemetra.sources.tables import read_table
from telemetra.spec import RAW_COLUMNS, RAW_SCHEMA, READING_COLUMNS, SENSOR_RULES, Rules

# Rules a replay is planned with: pressure down to 700 hPa, pH 1..13.
PROPOSED_RULES = SENSOR_RULES.with_bound("pressure", 700, 1100).with_bound("ph", 1, 13)

VALUE_FIELDS = ("temperature", "humidity", "pressure", "ph", "location", "status")


def _raw(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sensor_raw")


def rule_failures(spark: SparkSession, base: str, rules: Rules = SENSOR_RULES) -> DataFrame:
    """Every raw row with the ordered list of rules it fails."""
    return with_failures(_raw(spark, base), rules)


def rejection_rate_by_sensor(spark: SparkSession, base: str, rules: Rules = SENSOR_RULES) -> DataFrame:
    """Share of each sensor's raw rows that fail validation."""
    return (
        _raw(spark, base)
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~passes(rules)).alias("rejected"))
        .withColumn("reject_pct", percent("rejected", "rows"))
    )


def rule_change_impact(
    spark: SparkSession, base: str, current: Rules = SENSOR_RULES, proposed: Rules = PROPOSED_RULES
) -> DataFrame:
    """Per sensor, rows a proposed rule set would newly accept or reject."""
    now, new = passes(current), passes(proposed)
    return (
        _raw(spark, base)
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(now).alias("valid_now"),
            F.count_if(new).alias("valid_proposed"),
            F.count_if(new & ~now).alias("newly_valid"),
            F.count_if(now & ~new).alias("newly_rejected"),
        )
        .filter(F.col("newly_valid") + F.col("newly_rejected") > 0)
    )


def _undecodable():
    cond = F.lit(True)
    for c in READING_COLUMNS:
        cond = cond & F.col(c).isNull()
    return cond


def reject_trend_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per landing hour: raw rows, rejects, undecodable rows and rows with provenance."""
    return (
        _raw(spark, base)
        .groupBy(F.date_trunc("hour", "_ingested_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~passes()).alias("rejected"),
            F.count_if(_undecodable()).alias("undecodable"),
            F.count_if(F.col("_kafka_offset").isNotNull()).alias("with_provenance"),
        )
    )


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """How late readings landed, per sensor, in five lateness buckets."""
    raw = _raw(spark, base).filter(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    late = F.unix_micros("_ingested_at") - F.unix_micros("timestamp")
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    return raw.withColumn("_late", late).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late") < 0).alias("early"),
        F.count_if(F.col("_late").between(0, 5 * minute)).alias("within_5m"),
        F.count_if((F.col("_late") > 5 * minute) & (F.col("_late") <= hour)).alias("within_1h"),
        F.count_if((F.col("_late") > hour) & (F.col("_late") <= day)).alias("within_1d"),
        F.count_if(F.col("_late") > day).alias("over_1d"),
    )


def duplicate_rate_by_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Repeated deliveries per sensor and how many repeated readings disagree.

    Three pre-aggregated passes: distinct value combinations per reading,
    then combinations per reading, then readings per sensor.
    """
    raw = _raw(spark, base).filter(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    combos = raw.groupBy("sensor_id", "timestamp", *VALUE_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    readings = combos.groupBy("sensor_id", "timestamp").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_combos")
    )
    return (
        readings.groupBy("sensor_id")
        .agg(
            F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("_combos") > 1).alias("conflicting"),
        )
        .select("sensor_id", "rows", "readings", (F.col("rows") - F.col("readings")).alias("repeats"), "conflicting")
    )


def discarded_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Valid raw rows whose key is stored in the clean layer with other values,
    which the cleanse step drops silently."""
    raw = _raw(spark, base).filter(passes()).select("sensor_id", "timestamp", *VALUE_FIELDS)
    clean = read_table(spark, base, "sensor_clean").select(
        "sensor_id", "timestamp", *[F.col(c).alias(f"_s_{c}") for c in VALUE_FIELDS]
    )
    joined = raw.join(clean, ["sensor_id", "timestamp"])
    diffs = {c: ~F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in VALUE_FIELDS}
    any_diff = F.lit(False)
    for d in diffs.values():
        any_diff = any_diff | d
    return (
        joined.filter(any_diff)
        .groupBy("sensor_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("conflicting_rows"), *[F.bool_or(d).alias(f"_d_{c}") for c, d in diffs.items()])
        .select(
            "sensor_id", "timestamp", "conflicting_rows",
            F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in VALUE_FIELDS]))
            .cast("array<string>").alias("changed"),
        )
    )


def daily_fleet_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows and rejects by landing day next to clean readings, sensors
    and the active share by event day."""
    raw = (
        _raw(spark, base)
        .groupBy(F.to_date("_ingested_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(~passes()).alias("rejected"))
    )
    clean = (
        read_table(spark, base, "sensor_clean")
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("clean_readings"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.count_if(F.col("status") == "active").alias("_active"),
        )
    )
    both = raw.join(clean, "day", "full_outer")
    return both.select(
        "day",
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.coalesce("clean_readings", F.lit(0)).cast("long").alias("clean_readings"),
        F.coalesce("sensors", F.lit(0)).cast("long").alias("sensors"),
        percent("_active", "clean_readings").alias("active_pct"),
    )


def raw_as_of(spark: SparkSession, base: str, at: datetime = datetime(2026, 2, 16)) -> DataFrame:
    """Rows the append-only raw layer held at ``at``."""
    return as_of(_raw(spark, base), "_ingested_at", at)


# ------------------------------------------------------------- dead letters

def decode_letters(letters: DataFrame) -> DataFrame:
    """Dead-letter values (JSON of a raw row) back to raw columns, with the
    letter's own partition and offset."""
    parsed = F.from_json(payload_text("value"), RAW_SCHEMA)
    return letters.select(
        F.col("partition").alias("_letter_partition"),
        F.col("offset").alias("_letter_offset"),
        parsed.alias("_r"),
    ).select("_letter_partition", "_letter_offset", *[F.col(f"_r.{c}").alias(c) for c in RAW_COLUMNS])


def dead_letter_failure_counts(spark: SparkSession, base: str, rules: Rules = SENSOR_RULES) -> DataFrame:
    """Rejected rows per sensor (as written) and failed rule."""
    use_utc(spark)
    rows = decode_letters(read_table(spark, base, "dead_letters"))
    return (
        rows.select("sensor_id", F.explode(failed_rules(rules)).alias("rule"))
        .groupBy("sensor_id", "rule")
        .agg(F.count(F.lit(1)).alias("letters"))
    )


# ------------------------------------------------------------ SQL restatements
# Plain DuckDB restatements of the reports above, over the stored tables.

_RAW_COLS = (
    "sensor_id, (\"timestamp\" AT TIME ZONE 'UTC') AS \"timestamp\", temperature, humidity, pressure, ph, "
    "location, status, (_ingested_at AT TIME ZONE 'UTC') AS _ingested_at, _kafka_offset, _kafka_partition, "
    "_kafka_topic"
)

RULE_FAILURES_SQL = f"""
SELECT {_RAW_COLS},
  list_filter([
    CASE WHEN sensor_id IS NULL THEN 'sensor_id_null' END,
    CASE WHEN "timestamp" IS NULL THEN 'timestamp_null' END,
    CASE WHEN humidity IS NULL THEN 'humidity_null' END,
    CASE WHEN humidity IS NOT NULL AND (isnan(humidity) OR humidity NOT BETWEEN 0 AND 100) THEN 'humidity_range' END,
    CASE WHEN pressure IS NULL THEN 'pressure_null' END,
    CASE WHEN pressure IS NOT NULL AND (isnan(pressure) OR pressure NOT BETWEEN 800 AND 1100) THEN 'pressure_range' END,
    CASE WHEN ph IS NULL THEN 'ph_null' END,
    CASE WHEN ph IS NOT NULL AND (isnan(ph) OR ph NOT BETWEEN 0 AND 14) THEN 'ph_range' END
  ], lambda x: x IS NOT NULL) AS failed_rules
FROM sensor_raw
"""

REJECTION_RATE_BY_SENSOR_SQL = f"""
SELECT sensor_id, count(*) AS rows, count(*) FILTER (WHERE NOT {valid_sql()}) AS rejected,
       {percent_sql(f"count(*) FILTER (WHERE NOT {valid_sql()})", "count(*)")} AS reject_pct
FROM sensor_raw GROUP BY 1
"""

RULE_CHANGE_IMPACT_SQL = f"""
WITH r AS (SELECT sensor_id, {valid_sql()} AS now, {valid_sql((700, 1100), (1, 13))} AS new FROM sensor_raw)
SELECT sensor_id, count(*) AS rows, count(*) FILTER (WHERE now) AS valid_now,
       count(*) FILTER (WHERE new) AS valid_proposed,
       count(*) FILTER (WHERE new AND NOT now) AS newly_valid,
       count(*) FILTER (WHERE now AND NOT new) AS newly_rejected
FROM r GROUP BY 1 HAVING newly_valid + newly_rejected > 0
"""

REJECT_TREND_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', _ingested_at AT TIME ZONE 'UTC') AS hour, count(*) AS rows,
       count(*) FILTER (WHERE NOT {valid_sql()}) AS rejected,
       count(*) FILTER (WHERE sensor_id IS NULL AND "timestamp" IS NULL AND temperature IS NULL
                        AND humidity IS NULL AND pressure IS NULL AND ph IS NULL AND location IS NULL
                        AND status IS NULL) AS undecodable,
       count(_kafka_offset) AS with_provenance
FROM sensor_raw GROUP BY 1
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (SELECT sensor_id, epoch_us(_ingested_at) - epoch_us("timestamp") AS late
           FROM sensor_raw WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT sensor_id, count(*) AS rows,
       count(*) FILTER (WHERE late < 0) AS early,
       count(*) FILTER (WHERE late BETWEEN 0 AND 300000000) AS within_5m,
       count(*) FILTER (WHERE late > 300000000 AND late <= 3600000000) AS within_1h,
       count(*) FILTER (WHERE late > 3600000000 AND late <= 86400000000) AS within_1d,
       count(*) FILTER (WHERE late > 86400000000) AS over_1d
FROM r GROUP BY 1
"""

DUPLICATE_RATE_BY_SENSOR_SQL = """
WITH c AS (
  SELECT sensor_id, "timestamp", count(*) AS n
  FROM sensor_raw WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY sensor_id, "timestamp", temperature, humidity, pressure, ph, location, status),
k AS (SELECT sensor_id, "timestamp", sum(n) AS n, count(*) AS combos FROM c GROUP BY 1, 2)
SELECT sensor_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS readings,
       CAST(sum(n) AS BIGINT) - count(*) AS repeats, count(*) FILTER (WHERE combos > 1) AS conflicting
FROM k GROUP BY 1
"""

DISCARDED_CORRECTIONS_SQL = f"""
WITH j AS (
  SELECT r.sensor_id, (r."timestamp" AT TIME ZONE 'UTC') AS ts,
         r.temperature IS DISTINCT FROM c.temperature AS d_t, r.humidity IS DISTINCT FROM c.humidity AS d_h,
         r.pressure IS DISTINCT FROM c.pressure AS d_p, r.ph IS DISTINCT FROM c.ph AS d_ph,
         r.location IS DISTINCT FROM c.location AS d_l, r.status IS DISTINCT FROM c.status AS d_s
  FROM (SELECT * FROM sensor_raw WHERE {valid_sql()}) r
  JOIN sensor_clean c ON r.sensor_id = c.sensor_id AND r."timestamp" = c."timestamp")
SELECT sensor_id, ts AS "timestamp", count(*) AS conflicting_rows,
  list_filter([
    CASE WHEN bool_or(d_t) THEN 'temperature' END, CASE WHEN bool_or(d_h) THEN 'humidity' END,
    CASE WHEN bool_or(d_p) THEN 'pressure' END, CASE WHEN bool_or(d_ph) THEN 'ph' END,
    CASE WHEN bool_or(d_l) THEN 'location' END, CASE WHEN bool_or(d_s) THEN 'status' END
  ], lambda x: x IS NOT NULL) AS changed
FROM j WHERE d_t OR d_h OR d_p OR d_ph OR d_l OR d_s
GROUP BY 1, 2
"""

DAILY_FLEET_KPIS_SQL = f"""
WITH r AS (SELECT CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS raw_rows,
                  count(*) FILTER (WHERE NOT {valid_sql()}) AS rejected
           FROM sensor_raw GROUP BY 1),
c AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS clean_readings,
             count(DISTINCT sensor_id) AS sensors, count(*) FILTER (WHERE status = 'active') AS active
      FROM sensor_clean GROUP BY 1)
SELECT coalesce(r.day, c.day) AS day, coalesce(raw_rows, 0) AS raw_rows, coalesce(rejected, 0) AS rejected,
       coalesce(clean_readings, 0) AS clean_readings, coalesce(sensors, 0) AS sensors,
       {percent_sql('active', 'clean_readings')} AS active_pct
FROM r FULL OUTER JOIN c ON r.day = c.day
"""

RAW_AS_OF_SQL = f"""
SELECT {_RAW_COLS} FROM sensor_raw WHERE (_ingested_at AT TIME ZONE 'UTC') <= TIMESTAMP '2026-02-16 00:00:00'
"""


def dead_letter_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC hour of arrival on the reject topic: letters, distinct values,
    and repeats (letters whose exact value arrived before, at an earlier
    (timestamp, partition, offset)).

    Counted from two pre-aggregated summaries (per value and hour, per value)
    instead of ordering the letters of a value, since one landing run can send
    many identical letters (corrupt payloads carry only the run's stamp).
    """
    use_utc(spark)
    letters = read_table(spark, base, "dead_letters").withColumn("hour", F.date_trunc("hour", "timestamp"))
    per_hour = letters.groupBy("value", "hour").agg(F.count(F.lit(1)).alias("_n"))
    first = letters.groupBy("value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first")
    ).select("value", F.date_trunc("hour", F.col("_first.timestamp")).alias("_first_hour"))
    marked = per_hour.join(first, "value").select(
        "hour", "value", (F.col("_n") - (F.col("hour") == F.col("_first_hour")).cast("long")).alias("_repeats"), "_n"
    )
    return marked.groupBy("hour").agg(
        F.sum("_n").alias("letters"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("_repeats").alias("repeats"),
    )


DEAD_LETTER_REPEATS_SQL = """
WITH l AS (
  SELECT value, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour,
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS nth
  FROM dead_letters)
SELECT hour, count(*) AS letters, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (WHERE nth > 1) AS repeats
FROM l GROUP BY hour
"""

DEAD_LETTER_FAILURE_COUNTS_SQL = """
WITH l AS (
  SELECT json_extract_string(decode(value), '$.sensor_id') AS sensor_id,
         json_extract_string(decode(value), '$.timestamp') AS ts,
         TRY_CAST(json_extract_string(decode(value), '$.humidity') AS DOUBLE) AS humidity,
         TRY_CAST(json_extract_string(decode(value), '$.pressure') AS DOUBLE) AS pressure,
         TRY_CAST(json_extract_string(decode(value), '$.ph') AS DOUBLE) AS ph
  FROM dead_letters),
f AS (
  SELECT sensor_id, unnest(list_filter([
    CASE WHEN sensor_id IS NULL THEN 'sensor_id_null' END,
    CASE WHEN ts IS NULL THEN 'timestamp_null' END,
    CASE WHEN humidity IS NULL THEN 'humidity_null' END,
    CASE WHEN humidity IS NOT NULL AND (isnan(humidity) OR humidity NOT BETWEEN 0 AND 100) THEN 'humidity_range' END,
    CASE WHEN pressure IS NULL THEN 'pressure_null' END,
    CASE WHEN pressure IS NOT NULL AND (isnan(pressure) OR pressure NOT BETWEEN 800 AND 1100) THEN 'pressure_range' END,
    CASE WHEN ph IS NULL THEN 'ph_null' END,
    CASE WHEN ph IS NOT NULL AND (isnan(ph) OR ph NOT BETWEEN 0 AND 14) THEN 'ph_range' END
  ], lambda x: x IS NOT NULL)) AS rule
  FROM l)
SELECT sensor_id, rule, count(*) AS letters FROM f GROUP BY 1, 2
"""
