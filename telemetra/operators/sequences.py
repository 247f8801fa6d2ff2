"""Ordered per-key analysis that stays parallel under hot keys.

Consecutive-reading questions (gaps, runs, status changes, sessions, running
maxima) need each row's predecessor in key order. A window partitioned only
by the key would put a hot sensor, possibly a third of all rows, on one task.
Instead the rows are split by key *and* a bucket of the order column (an hour
of event time, a range of offsets): each (key, bucket) is ordered on its own
task, and the last row of every bucket is carried to the next non-empty bucket
through a per-bucket summary that holds one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


# A (key, hour) with more rows than this is split into one-second buckets.
HEAVY_ROWS = 2_000_000
TIME_BUCKET = "_time_bucket"


def hour_bucket(column: str) -> Column:
    """Start of the UTC hour of ``column``."""
    return F.date_trunc("hour", F.col(column))


def with_time_bucket(df: DataFrame, keys, column: str, heavy_rows: int = HEAVY_ROWS,
                     name: str = TIME_BUCKET) -> DataFrame:
    """Adds ``name``: the hour of ``column``, or its second when the key's
    hour holds more than ``heavy_rows`` rows, so even a burst that puts a
    large share of all rows into one sensor-hour is ordered on many tasks.

    The heavy hours are found with a pre-aggregated count and broadcast: each
    one stands for more than ``heavy_rows`` input rows, so there are at most
    ``rows / heavy_rows`` of them.
    """
    keys = list(keys)
    tagged = df.withColumn("_hour", hour_bucket(column))
    heavy = (
        tagged.groupBy(*keys, "_hour").count()
        .filter(F.col("count") > heavy_rows)
        .select(*keys, "_hour", F.lit(True).alias("_heavy"))
    )
    joined = tagged.join(F.broadcast(heavy), on=[*keys, "_hour"], how="left")
    bucket = F.when(F.col("_heavy"), F.date_trunc("second", F.col(column))).otherwise(F.col("_hour"))
    return joined.withColumn(name, bucket).drop("_hour", "_heavy")


def with_previous(
    df: DataFrame,
    keys,
    order,
    carry,
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``prev_<c>`` for each ``carry`` column: its value on the previous
    row of the same key in ``order`` (NULL for the key's first row).

    ``order`` must be a total order within a key; ``keys`` must not be NULL.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    data = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    data = data.withColumn("_pos", F.row_number().over(w))
    for c in carry:
        data = data.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    last = (
        data.groupBy(*keys, BUCKET)
        .agg(F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*order)).alias("_last"))
    )
    carried = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET))
    ).select(*keys, BUCKET, "_carry")
    joined = data.join(carried, on=[*keys, BUCKET], how="left")
    for c in carry:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_pos") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"{prefix}{c}")),
        )
    return joined.drop("_carry", "_pos")


def running_max(
    df: DataFrame,
    keys,
    order,
    value: Column,
    bucket: Column,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Adds ``name``: the greatest ``value`` over the key's rows up to this
    row in ``order`` (this row included unless ``inclusive`` is False)."""
    keys, order = list(keys), list(order)
    data = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    data = data.withColumn("_in_bucket", F.max("_v").over(w))
    per_bucket = data.groupBy(*keys, BUCKET).agg(F.max("_v").alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.withColumn("_before", F.max("_bmax").over(wb)).select(*keys, BUCKET, "_before")
    joined = data.join(before, on=[*keys, BUCKET], how="left")
    return joined.withColumn(name, F.greatest("_in_bucket", "_before")).drop(
        "_v", "_in_bucket", "_before", BUCKET
    )


def segment_starts(
    df: DataFrame,
    keys,
    order: str,
    carry,
    is_start,
    bucket: Column,
    name: str = "segment_start",
) -> DataFrame:
    """Adds ``name``: the ``order`` value of the first row of the segment each
    row belongs to, where a segment starts at every row for which
    ``is_start(prev, cur)`` holds. ``prev`` and ``cur`` map each ``carry``
    column to the previous row's and this row's value (all NULL before the
    key's first row).

    One ordered pass per (key, bucket) marks the starts inside a bucket; a
    one-row-per-bucket summary decides whether a bucket's first row starts a
    segment and carries the latest start into later buckets.
    """
    keys, carry = list(keys), list(carry)
    data = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order)
    prev = {c: F.lag(c).over(w) for c in carry}
    cur = {c: F.col(c) for c in carry}
    data = data.withColumn("_pos", F.row_number().over(w))
    inner = (F.col("_pos") > 1) & F.coalesce(is_start(prev, cur), F.lit(False))
    data = data.withColumn("_inner_start", F.when(inner, F.col(order)))
    data = data.withColumn("_in", F.max("_inner_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    packed = F.struct(*[F.col(c) for c in carry])
    facts = data.groupBy(*keys, BUCKET).agg(
        F.min_by(packed, F.col(order)).alias("_first"),
        F.min(order).alias("_first_at"),
        F.max_by(packed, F.col(order)).alias("_last"),
        F.max("_inner_start").alias("_last_inner"),
    )
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    facts = facts.withColumn("_prev_last", F.lag("_last").over(wb))
    opens = is_start({c: F.col(f"_prev_last.{c}") for c in carry}, {c: F.col(f"_first.{c}") for c in carry})
    facts = facts.withColumn("_first_opens", F.coalesce(opens, F.lit(False)))
    facts = facts.withColumn(
        "_fresh", F.coalesce(F.col("_last_inner"), F.when(F.col("_first_opens"), F.col("_first_at")))
    ).withColumn(
        "_carried", F.last("_fresh", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
    ).select(*keys, BUCKET, "_first_opens", "_first_at", "_carried")
    joined = data.join(facts, on=[*keys, BUCKET], how="left")
    start = F.coalesce(
        F.col("_in"), F.when(F.col("_first_opens"), F.col("_first_at")).otherwise(F.col("_carried"))
    )
    return joined.withColumn(name, start).drop(
        BUCKET, "_pos", "_inner_start", "_in", "_first_opens", "_first_at", "_carried"
    )
