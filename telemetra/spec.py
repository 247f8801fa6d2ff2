"""One declarative description of the telemetry data model.

Every layer schema, the validation rules, the reading identity and the window
metrics are derived from the definitions here, so a new field or rule is
declared once instead of being restated in each job.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# The eight fields of one sensor reading, in payload order.
READING_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("sensor_id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("temperature", T.DoubleType()),
    ("humidity", T.DoubleType()),
    ("pressure", T.DoubleType()),
    ("ph", T.DoubleType()),
    ("location", T.StringType()),
    ("status", T.StringType()),
)
READING_COLUMNS = tuple(name for name, _ in READING_FIELDS)
MEASURES = ("temperature", "humidity", "pressure", "ph")

# Reading identity: one clean row per key.
IDENTITY = ("sensor_id", "timestamp")

# Status words counted by the window metrics, compared exactly.
STATUSES = ("active", "degraded", "offline")

# Audit and provenance columns added by the raw layer.
RAW_AUDIT: tuple[tuple[str, T.DataType], ...] = (
    ("_ingested_at", T.TimestampType()),
    ("_kafka_offset", T.LongType()),
    ("_kafka_partition", T.IntegerType()),
    ("_kafka_topic", T.StringType()),
)
CLEAN_AUDIT: tuple[tuple[str, T.DataType], ...] = (
    ("_processed_at", T.TimestampType()),
    ("_dedup_key", T.StringType()),
)

# Envelope of a message on the readings topic (key/value are raw bytes).
MESSAGE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("timestamp", T.TimestampType()),
)

METRIC_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("window_start", T.TimestampType()),
    ("window_end", T.TimestampType()),
    ("sensor_id", T.StringType()),
    ("location", T.StringType()),
    ("avg_temperature", T.DoubleType()),
    ("min_temperature", T.DoubleType()),
    ("max_temperature", T.DoubleType()),
    ("avg_humidity", T.DoubleType()),
    ("avg_pressure", T.DoubleType()),
    ("avg_ph", T.DoubleType()),
    ("event_count", T.LongType()),
    ("active_count", T.LongType()),
    ("degraded_count", T.LongType()),
    ("offline_count", T.LongType()),
    ("_processed_at", T.TimestampType()),
)
METRIC_COLUMNS = tuple(name for name, _ in METRIC_FIELDS)
# Stored metric rows are matched on the window, sensor and location.
METRIC_KEY = ("window_start", "sensor_id", "location")


def struct(fields) -> T.StructType:
    """A Spark schema of nullable fields from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


READING_SCHEMA = struct(READING_FIELDS)
RAW_SCHEMA = struct(READING_FIELDS + RAW_AUDIT)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)
CLEAN_SCHEMA = struct(READING_FIELDS + CLEAN_AUDIT)
CLEAN_COLUMNS = tuple(CLEAN_SCHEMA.names)
MESSAGE_SCHEMA = struct(MESSAGE_FIELDS)
METRIC_SCHEMA = struct(METRIC_FIELDS)


@dataclass(frozen=True)
class Bound:
    """Inclusive range rule on one measure; NULL and NaN never pass."""

    column: str
    low: float
    high: float


@dataclass(frozen=True)
class Rules:
    """Validation rules of the cleanse step.

    ``required`` columns must be non-null; every ``bounds`` column must be
    non-null, not NaN and inside its inclusive range. Other columns are not
    checked.
    """

    required: tuple[str, ...] = IDENTITY
    bounds: tuple[Bound, ...] = field(
        default_factory=lambda: (
            Bound("humidity", 0.0, 100.0),
            Bound("pressure", 800.0, 1100.0),
            Bound("ph", 0.0, 14.0),
        )
    )

    def with_bound(self, column: str, low: float, high: float) -> "Rules":
        """A copy with the range of ``column`` replaced (or added)."""
        kept = tuple(b for b in self.bounds if b.column != column)
        new = Bound(column, float(low), float(high))
        order = [b.column for b in self.bounds]
        merged = list(kept) + [new]
        merged.sort(key=lambda b: order.index(b.column) if b.column in order else len(order))
        return replace(self, bounds=tuple(merged))


SENSOR_RULES = Rules()
