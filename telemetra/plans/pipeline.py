"""The layered jobs: ingest, cleanse, aggregate, their combined refresh, and
the maintenance jobs that replay, backfill and rewrite layers.

Job functions take layers and streams; the ``(spark, base)`` entry points run
a job against the stored tables below ``base``. The stored tables are read-only:
jobs write to layers in a fresh folder below ``spark.checkpoint.dir`` that hold a
stored table as their content. Appended rows join it, and a day that a job
rewrites takes the place of the stored one. Nothing else is copied.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import spec
from telemetra.functions.codec import decode_reading, encode_value, wide_fields
from telemetra.operators.dedup import keep_first, keep_first_arrival, nulls_last, only_new
from telemetra.operators.metrics import window_metrics
from telemetra.operators.quality import split_valid
from telemetra.operators.upsert import upsert, upsert_coalesced
from telemetra.plans.quality import decode_letters
from telemetra.plans.sqltext import utc_sql, valid_sql
from telemetra.session import prepare, stage, work_dir
from telemetra.sources import catalog
from telemetra.sources.layers import Layer, clean_layer, metrics_layer
from telemetra.sources.tables import read_table, stream_path
from telemetra.streaming import cleanse as cleanse_stream
from telemetra.streaming import ingest as ingest_stream

METRIC_VALUES = [c for c in spec.METRIC_COLUMNS if c not in spec.METRIC_KEY and c != "_processed_at"]


# ------------------------------------------------------------------ metrics

def keep_unchanged_stamps(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """A recomputed window identical to a stored one keeps the stored
    ``_processed_at``, so recomputing unchanged input changes nothing."""
    cols = list(spec.METRIC_KEY) + METRIC_VALUES
    old = stored.groupBy(*cols).agg(F.max("_processed_at").alias("_old_at"))
    cond = None
    for c in cols:
        e = fresh[c].eqNullSafe(old[c])
        cond = e if cond is None else cond & e
    joined = fresh.join(old, cond, "left")
    return joined.select(
        *[fresh[c] for c in spec.METRIC_COLUMNS if c != "_processed_at"],
        F.coalesce(old["_old_at"], fresh["_processed_at"]).alias("_processed_at"),
    ).select(*spec.METRIC_COLUMNS)


def merge_days(metrics: Layer, fresh: DataFrame, merge) -> None:
    """Merges ``fresh`` windows into the days they touch and rewrites only
    those day partitions. The merged days are staged in the shared folder
    first, so the write never re-reads partitions it replaces."""
    spark = fresh.sparkSession
    metrics.ensure(spark)
    fresh = stage(fresh, "windows")
    days = [r[0] for r in fresh.select(F.to_date("window_start")).distinct().collect()]
    if not days:
        return
    stored = metrics.read(spark, days).select(*spec.METRIC_COLUMNS)
    merged = stage(merge(stored, keep_unchanged_stamps(fresh, stored)), "merged")
    metrics.replace_days(merged)


def aggregate(clean: DataFrame, metrics: Layer, processed_at: datetime | None = None) -> None:
    """Recomputes minute metrics from ``clean`` and upserts them (NULL
    location matches only NULL; unmatched stored rows stay)."""
    fresh = window_metrics(clean, processed_at=processed_at)
    merge_days(metrics, fresh, lambda stored, new: upsert(stored, new, spec.METRIC_KEY))


def aggregate_coalesced(clean: DataFrame, metrics: Layer, processed_at: datetime | None = None) -> None:
    """Upsert with the NULL-as-empty location key; fails before writing when
    a stored row would match two new windows."""
    fresh = window_metrics(clean, processed_at=processed_at)
    merge_days(metrics, fresh, lambda stored, new: upsert_coalesced(stored, new, spec.METRIC_KEY, "location"))


def refresh_metric_days(clean: Layer, metrics: Layer, days: list, processed_at: datetime | None = None) -> None:
    """Replaces the metrics of ``days`` with windows recomputed from every
    clean row of those days; other days are not touched."""
    if not days:
        return
    spark = SparkSession.getActiveSession()
    metrics.ensure(spark)
    fresh = window_metrics(clean.read(spark, days).select(*spec.CLEAN_COLUMNS), processed_at=processed_at)
    metrics.replace_days(stage(fresh, "windows"))


# ------------------------------------------------------------ entry points

def over_metrics(spark: SparkSession, base: str, root: str) -> Layer:
    """A metrics layer below ``root`` that holds the stored metrics of ``base`` until
    their days are rewritten."""
    layer = metrics_layer(f"{root}/metrics").replacing(read_table(spark, base, "sensor_metrics"))
    layer.ensure(spark)
    return layer


def over_clean(spark: SparkSession, base: str, root: str) -> Layer:
    """A clean layer below ``root`` that holds the stored clean rows of ``base`` until
    their days are rewritten."""
    layer = clean_layer(f"{root}/clean").replacing(read_table(spark, base, "sensor_clean"))
    layer.ensure(spark)
    return layer


def extend_clean(spark: SparkSession, base: str, root: str) -> Layer:
    """A clean layer below ``root`` that reads the stored clean table of
    ``base`` as its existing rows and appends new ones to its own folder."""
    layer = clean_layer(f"{root}/clean").extending(read_table(spark, base, "sensor_clean"))
    layer.ensure(spark)
    return layer


def aggregate_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Recompute minute metrics from the clean layer and upsert the stored table."""
    prepare(spark)
    root = work_dir(spark, "aggregate")
    metrics = over_metrics(spark, base, root)
    aggregate(read_table(spark, base, "sensor_clean"), metrics)
    return metrics.read_data(spark)


def upsert_metrics_coalesced(spark: SparkSession, base: str) -> DataFrame:
    """Recompute minute metrics and upsert them with NULL locations matching empty ones."""
    prepare(spark)
    root = work_dir(spark, "upsert-coalesced")
    metrics = over_metrics(spark, base, root)
    aggregate_coalesced(read_table(spark, base, "sensor_clean"), metrics)
    return metrics.read_data(spark)


def _run_cleanse(spark: SparkSession, source: str, clean: Layer, root: str):
    letters = f"{root}/dead_letters"
    query = cleanse_stream.cleanse(
        cleanse_stream.read_landed(spark, source),
        cleanse_stream.Cleanser(clean, letters),
        f"{root}/checkpoints/cleanse",
    )
    query.awaitTermination()
    return letters


def cleanse_run(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Cleanses the stored raw rows as one delivery against the stored clean
    layer; returns (rows added to the clean layer, dead letters)."""
    prepare(spark)
    root = work_dir(spark, "cleanse")
    clean = extend_clean(spark, base, root)
    letters = _run_cleanse(spark, stream_path(spark, base, "sensor_raw"), clean, root)
    added = clean.read_written(spark).select(*spec.CLEAN_COLUMNS)
    return added, _letters_or_empty(spark, letters)


def _letters_or_empty(spark: SparkSession, path: str) -> DataFrame:
    probe = Layer(path, spec.struct((("value", spec.T.StringType()),)), "value", "batch_id")
    if not probe.exists(spark):
        return spark.createDataFrame([], "value string")
    return cleanse_stream.read_dead_letters(spark, path)


def cleanse_raw(spark: SparkSession, base: str) -> DataFrame:
    """Rows the cleanse job adds to the clean layer from the stored raw rows."""
    return cleanse_run(spark, base)[0]


def dead_letter_output(spark: SparkSession, base: str) -> DataFrame:
    """Dead letters the cleanse job writes for the stored raw rows."""
    return cleanse_run(spark, base)[1]


def ingest_messages(spark: SparkSession, base: str) -> DataFrame:
    """Land every stored message in a raw layer and return it."""
    prepare(spark)
    root = work_dir(spark, "ingest")
    query = ingest_stream.ingest(
        ingest_stream.read_messages(spark, stream_path(spark, base, "sensor_messages")),
        f"{root}/raw",
        f"{root}/checkpoints/ingest",
    )
    query.awaitTermination()
    return ingest_stream.read_landed_batch(spark, f"{root}/raw")


def incremental_metrics_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Cleanse the stored raw rows, append the new clean rows and rebuild the
    metrics of exactly the days they touched."""
    prepare(spark)
    root = work_dir(spark, "incremental")
    clean = extend_clean(spark, base, root)
    metrics = over_metrics(spark, base, root)
    raw = read_table(spark, base, "sensor_raw")
    new, days, survivors = cleanse_stream.new_clean_rows(raw, clean)
    # Staged once: the new rows depend on the stored keys, so they must not be
    # recomputed after the append below.
    new = stage(cleanse_stream.conform_clean(new, F.current_timestamp()), "new-clean")
    survivors.unpersist()
    touched = [r[0] for r in new.select(F.to_date("timestamp")).distinct().collect()]
    if touched:
        clean.append(new)
    refresh_metric_days(clean, metrics, touched)
    return metrics.read_data(spark)


def refresh(spark: SparkSession, messages: str, root: str, clean: Layer, metrics: Layer) -> None:
    """Ingest, cleanse the newly landed rows, and aggregate, in order, in
    this session; a failing stage raises before any later stage runs."""
    raw_path = f"{root}/raw"
    ingest_stream.ingest(
        ingest_stream.read_messages(spark, messages), raw_path, f"{root}/checkpoints/ingest"
    ).awaitTermination()
    landed = ingest_stream.read_landed_stream(spark, raw_path)
    cleanse_stream.cleanse(
        landed, cleanse_stream.Cleanser(clean, f"{root}/dead_letters"), f"{root}/checkpoints/cleanse"
    ).awaitTermination()
    aggregate(clean.read_data(spark), metrics)


def start_continuous(spark: SparkSession, messages: DataFrame, root: str, clean: Layer,
                     every: str = "1 minute") -> tuple:
    """Always-on ingest and cleanse: two streaming queries on processing-time
    triggers, the second reading the raw layer the first one lands. Returns
    both query handles; aggregation then runs on its own schedule
    (``aggregate`` or ``refresh_metric_days``)."""
    raw_path = f"{root}/raw"
    landing = ingest_stream.ingest(messages, raw_path, f"{root}/checkpoints/ingest", every=every)
    landed = ingest_stream.read_landed_stream(spark, raw_path)
    cleansing = cleanse_stream.cleanse(
        landed, cleanse_stream.Cleanser(clean, f"{root}/dead_letters"), f"{root}/checkpoints/cleanse", every=every
    )
    return landing, cleansing


def refresh_all_layers(spark: SparkSession, base: str) -> DataFrame:
    """Ingest, cleanse and aggregate in one session; the resulting metrics table."""
    prepare(spark)
    root = work_dir(spark, "refresh")
    clean = extend_clean(spark, base, root)
    metrics = over_metrics(spark, base, root)
    refresh(spark, stream_path(spark, base, "sensor_messages"), root, clean, metrics)
    return metrics.read_data(spark)


# ------------------------------------------------------------------ replay

# Replay parameters: event-time range and the widened pressure rule.
REPLAY_START = datetime(2026, 2, 13)
REPLAY_END = datetime(2026, 2, 16)
REPLAY_RULES = spec.SENSOR_RULES.with_bound("pressure", 700, 1100)


def replay(raw: DataFrame, clean: Layer, metrics: Layer | None, start: datetime, end: datetime,
           rules: spec.Rules, processed_at: datetime | None = None) -> DataFrame:
    """Rebuilds the clean rows with event time in [start, end) from raw rows
    alone under ``rules`` and replaces them in the clean layer; days of the
    range left without rows are emptied, and their metrics rebuilt.

    Returns the replayed rows.
    """
    spark = raw.sparkSession
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    in_range = (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)
    valid, _ = split_valid(raw.filter(in_range), rules)
    rebuilt = keep_first_arrival(valid.select(*spec.RAW_COLUMNS))
    stamp = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    rebuilt = stage(cleanse_stream.conform_clean(rebuilt, stamp), "replayed")
    days = _days_between(start, end)
    kept = clean.read(spark, days).filter(~in_range).select(*spec.CLEAN_COLUMNS)
    content = stage(kept.unionByName(rebuilt), "replay-days")
    filled = {r[0] for r in content.select(F.to_date("timestamp")).distinct().collect()}
    clean.replace_days(content)
    clean.clear_days(spark, [d for d in days if d not in filled])
    if metrics is not None:
        metrics.ensure(spark)
        metrics.clear_days(spark, [d for d in days if d not in filled])
        refresh_metric_days(clean, metrics, sorted(filled), processed_at)
    return rebuilt


def _days_between(start: datetime, end: datetime) -> list:
    first = start.date()
    last = (end - timedelta(microseconds=1)).date()
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def replay_raw_range(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows of the replay range after rebuilding it under the widened pressure rule."""
    prepare(spark)
    root = work_dir(spark, "replay")
    clean, metrics = over_clean(spark, base, root), over_metrics(spark, base, root)
    replay(read_table(spark, base, "sensor_raw"), clean, metrics, REPLAY_START, REPLAY_END, REPLAY_RULES)
    lo, hi = F.lit(REPLAY_START).cast("timestamp"), F.lit(REPLAY_END).cast("timestamp")
    return (
        clean.read_data(spark)
        .filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
        .select(*spec.READING_COLUMNS, "_dedup_key")
    )


# --------------------------------------------------------------- backfill

def calibration_fix(df: DataFrame) -> DataFrame:
    """Humidity in (100, 105] reads 100; pressure in [780, 800) reads 800."""
    return df.withColumn(
        "humidity", F.when((F.col("humidity") > 100) & (F.col("humidity") <= 105), F.lit(100.0)).otherwise(F.col("humidity"))
    ).withColumn(
        "pressure", F.when((F.col("pressure") < 800) & (F.col("pressure") >= 780), F.lit(800.0)).otherwise(F.col("pressure"))
    )


def backfill(letters: DataFrame, clean: Layer, log_path: str, fix=calibration_fix,
             rules: spec.Rules = spec.SENSOR_RULES) -> DataFrame:
    """Corrects dead letters, readmits those that now pass and whose key is
    not stored, appends them to the clean layer and logs which letters were
    readmitted. Returns the readmitted clean rows."""
    spark = letters.sparkSession
    rows = fix(decode_letters(letters))
    valid, _ = split_valid(rows, rules)
    first = keep_first(valid, spec.IDENTITY, nulls_last("_letter_partition", "_letter_offset"))
    days = [r[0] for r in first.select(F.to_date("timestamp")).distinct().collect()]
    admitted = stage(only_new(first, clean.read(spark, days), spec.IDENTITY), "readmitted")
    admitted.select(
        F.col("_letter_partition").alias("partition"), F.col("_letter_offset").alias("offset"),
        "sensor_id", "timestamp", F.current_timestamp().alias("readmitted_at"),
    ).write.mode("append").parquet(log_path)
    out = cleanse_stream.conform_clean(admitted, F.current_timestamp())
    clean.append(out)
    return admitted


def dead_letter_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Readings readmitted from the dead letters after the calibration fix."""
    prepare(spark)
    root = work_dir(spark, "backfill")
    clean = extend_clean(spark, base, root)
    admitted = backfill(read_table(spark, base, "dead_letters"), clean, f"{root}/readmitted")
    return admitted.select(*spec.READING_COLUMNS, cleanse_stream.dedup_key().alias("_dedup_key"))


# ---------------------------------------------------------- publish, rewrite

def encode(df: DataFrame) -> DataFrame:
    """Readings as keyed JSON messages (key = sensor id bytes)."""
    return df.select(F.col("sensor_id").cast("binary").alias("key"), encode_value().alias("value"))


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Publish the clean readings as messages to a message folder."""
    prepare(spark)
    path = f"{work_dir(spark, 'publish')}/messages"
    encode(read_table(spark, base, "sensor_clean")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Envelopes back to reading columns, as the ingest job decodes them."""
    return messages.select(decode_reading("value").alias("_r")).select("_r.*")


def write_hourly(df: DataFrame, path: str) -> DataFrame:
    """Writes readings partitioned by UTC year, month, day and hour of event
    time (dynamic overwrite: rewriting an hour replaces only that hour)."""
    spark = df.sparkSession
    parts = df.select(
        "*",
        F.year("timestamp").alias("year"), F.month("timestamp").alias("month"),
        F.dayofmonth("timestamp").alias("day"), F.hour("timestamp").alias("hour"),
    )
    (
        parts.hint("rebalance", *map(F.col, ("year", "month", "day", "hour"))).sortWithinPartitions("year", "month", "day", "hour")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month", "day", "hour").parquet(path)
    )
    schema = spec.struct(
        tuple((f.name, f.dataType) for f in df.schema.fields)
        + (("year", spec.T.IntegerType()), ("month", spec.T.IntegerType()),
           ("day", spec.T.IntegerType()), ("hour", spec.T.IntegerType()))
    )
    return spark.read.schema(schema).parquet(path)


def hourly_partition_write(spark: SparkSession, base: str) -> DataFrame:
    """The clean layer rewritten by event hour, read back."""
    prepare(spark)
    return write_hourly(read_table(spark, base, "sensor_clean"), f"{work_dir(spark, 'hourly')}/clean")


def raw_to_columnar(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite the raw layer as snappy Parquet partitioned by event day."""
    prepare(spark)
    path = f"{work_dir(spark, 'columnar')}/raw"
    raw = read_table(spark, base, "sensor_raw").withColumn("event_date", F.to_date("timestamp"))
    (
        raw.hint("rebalance", F.col("event_date")).sortWithinPartitions("event_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
        .partitionBy("event_date").parquet(path)
    )
    schema = spec.struct(spec.READING_FIELDS + spec.RAW_AUDIT + (("event_date", spec.T.DateType()),))
    return spark.read.schema(schema).parquet(path)


# ------------------------------------------------------------- schema change

# Nullable fields added to the raw layer: battery voltage and firmware.
WIDE_FIELDS = (("battery_mv", spec.T.LongType()), ("fw", spec.T.StringType()))


def widen(raw_table: str, messages: DataFrame) -> None:
    """Adds the two fields to the stored schema of a raw catalog table and appends decoded
    messages that carry them. Files of older rows stay as they are."""
    extra = messages.select(
        decode_reading("value").alias("_r"),
        F.current_timestamp().alias("_ingested_at"),
        F.col("offset").alias("_kafka_offset"),
        F.col("partition").alias("_kafka_partition"),
        F.col("topic").alias("_kafka_topic"),
        *wide_fields("value"),
    ).select("_r.*", "_ingested_at", "_kafka_offset", "_kafka_partition", "_kafka_topic", "battery_mv", "fw")
    catalog.add_columns(messages.sparkSession, raw_table, list(spec.struct(WIDE_FIELDS)))
    catalog.append(extra, raw_table)


# ------------------------------------------------------------ SQL restatements
# DuckDB restatements over the stored tables (sensor_raw, sensor_clean,
# dead_letters registered as views).

_SURVIVOR_ORDER = (
    "_kafka_partition NULLS LAST, _kafka_offset NULLS LAST, _ingested_at NULLS LAST, temperature NULLS LAST, "
    "humidity NULLS LAST, pressure NULLS LAST, ph NULLS LAST, location NULLS LAST, status NULLS LAST, "
    "_kafka_topic NULLS LAST"
)

REPLAY_RAW_RANGE_SQL = f"""
WITH r AS (
  SELECT * FROM sensor_raw
  WHERE {utc_sql('"timestamp"')} >= TIMESTAMP '2026-02-13 00:00:00'
    AND {utc_sql('"timestamp"')} < TIMESTAMP '2026-02-16 00:00:00'
    AND {valid_sql((700, 1100), (0, 14))}
  QUALIFY row_number() OVER (PARTITION BY sensor_id, "timestamp" ORDER BY {_SURVIVOR_ORDER}) = 1)
SELECT sensor_id, {utc_sql('"timestamp"')} AS "timestamp", temperature, humidity, pressure, ph, location, status,
       sensor_id || '|' || CAST({utc_sql('"timestamp"')} AS VARCHAR) AS _dedup_key
FROM r
"""

DEAD_LETTER_BACKFILL_SQL = f"""
WITH l AS (SELECT "partition", "offset", decode(value) AS j FROM dead_letters),
p AS (
  SELECT "partition", "offset", json_extract_string(j, '$.sensor_id') AS sensor_id,
         TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS ts,
         TRY_CAST(json_extract_string(j, '$.temperature') AS DOUBLE) AS temperature,
         TRY_CAST(json_extract_string(j, '$.humidity') AS DOUBLE) AS h,
         TRY_CAST(json_extract_string(j, '$.pressure') AS DOUBLE) AS p,
         TRY_CAST(json_extract_string(j, '$.ph') AS DOUBLE) AS ph,
         json_extract_string(j, '$.location') AS location, json_extract_string(j, '$.status') AS status
  FROM l),
f AS (
  SELECT *, CASE WHEN h > 100 AND h <= 105 THEN 100.0 ELSE h END AS humidity,
            CASE WHEN p < 800 AND p >= 780 THEN 800.0 ELSE p END AS pressure
  FROM p),
k AS (
  SELECT * FROM f
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    AND humidity IS NOT NULL AND NOT isnan(humidity) AND humidity BETWEEN 0 AND 100
    AND pressure IS NOT NULL AND NOT isnan(pressure) AND pressure BETWEEN 800 AND 1100
    AND ph IS NOT NULL AND NOT isnan(ph) AND ph BETWEEN 0 AND 14
  QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY "partition", "offset") = 1)
SELECT sensor_id, {utc_sql('ts')} AS "timestamp", temperature, humidity, pressure, ph, location, status,
       sensor_id || '|' || CAST({utc_sql('ts')} AS VARCHAR) AS _dedup_key
FROM k
WHERE NOT EXISTS (SELECT 1 FROM sensor_clean c WHERE c.sensor_id = k.sensor_id AND c."timestamp" = k.ts)
"""

RAW_TO_COLUMNAR_SQL = f"""
SELECT sensor_id, {utc_sql('"timestamp"')} AS "timestamp", temperature, humidity, pressure, ph, location, status,
       {utc_sql('_ingested_at')} AS _ingested_at, _kafka_offset, _kafka_partition, _kafka_topic,
       CAST({utc_sql('"timestamp"')} AS DATE) AS event_date
FROM sensor_raw
"""

HOURLY_PARTITION_WRITE_SQL = f"""
SELECT sensor_id, {utc_sql('"timestamp"')} AS "timestamp", temperature, humidity, pressure, ph, location, status,
       {utc_sql('_processed_at')} AS _processed_at, _dedup_key,
       CAST(year({utc_sql('"timestamp"')}) AS INTEGER) AS "year", CAST(month({utc_sql('"timestamp"')}) AS INTEGER) AS "month",
       CAST(day({utc_sql('"timestamp"')}) AS INTEGER) AS "day", CAST(hour({utc_sql('"timestamp"')}) AS INTEGER) AS "hour"
FROM sensor_clean
"""
