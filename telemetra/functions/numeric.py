"""Exact decimal means and percentages, rounded half away from zero.

Averaging doubles and rounding the result is not exact: a mean such as 20.505
may be stored as 20.50499999 and round the wrong way, and the error depends on
the order in which partial sums are combined. These helpers keep the sum as a
decimal, turn it into an integer number of units and divide with integer
arithmetic, so every partition layout gives the same, exactly rounded value.

They work in two steps because the integer division runs after aggregation:
``mean_parts`` returns aggregate columns under hidden names and
``mean_result`` builds the final column from them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inputs are read exactly up to this many decimals (readings carry two).
INPUT_SCALE = 6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """The value, or NULL when it is NULL or NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


# Values at least this large take the decimal path; smaller ones are summed
# exactly as 64-bit integers of micro-units (their product stays below 2^53).
FAST_LIMIT = 1e9
# Values and sums from here on, infinite ones too, are averaged as doubles.
EXACT_LIMIT = 10 ** 24


def mean_parts(value, name: str, weight=None) -> list[Column]:
    """Aggregates behind ``mean_result(name)``.

    Without ``weight`` this is the mean of the non-null values; with it, the
    mean weighted by ``weight`` over rows whose value is not null. A NaN value
    anywhere in the group makes the mean NaN.

    Two exact sums are kept: 64-bit integer micro-units (fast, NULL on
    overflow) and a decimal sum used only when the integer one cannot be. A mean
    that no decimal can hold, such as that of infinity, is taken as a double.
    """
    v = _col(value)
    fin = finite(v)
    x = F.when(F.abs(fin) < F.lit(float(EXACT_LIMIT)), fin).try_cast(f"decimal(38,{INPUT_SCALE})")
    small = F.when(F.abs(fin) < F.lit(FAST_LIMIT), F.round(fin * F.lit(10.0 ** INPUT_SCALE)).cast("long"))
    if weight is None:
        num, plain = F.try_sum(x), F.avg(fin)
        fast = F.try_sum(small)
        den = F.count(fin)
    else:
        w = _col(weight).cast("long")
        num, plain = F.try_sum(F.try_multiply(x, w)), F.sum(fin * w) / F.nullif(F.sum(F.when(fin.isNotNull(), w)), F.lit(0))
        fast = F.try_sum(F.try_multiply(small, w))
        den = F.sum(F.when(v.isNotNull() & ~F.isnan(v), w))
    return [
        num.alias(f"__{name}_num"),
        fast.alias(f"__{name}_fast"),
        F.bool_or(F.abs(fin) >= F.lit(FAST_LIMIT)).alias(f"__{name}_big"),
        F.bool_or(F.abs(fin) >= F.lit(float(EXACT_LIMIT))).alias(f"__{name}_wide"),
        plain.alias(f"__{name}_plain"),
        den.alias(f"__{name}_den"),
        F.bool_or(F.isnan(v)).alias(f"__{name}_nan"),
    ]


def mean_result(name: str, digits: int = 2) -> Column:
    """Exact mean from ``mean_parts``, rounded half away from zero."""
    unit = 10 ** (INPUT_SCALE - digits)
    num, den, nan = f"`__{name}_num`", f"`__{name}_den`", f"`__{name}_nan`"
    fast, big = f"`__{name}_fast`", f"`__{name}_big`"
    wide, plain = f"`__{name}_wide`", f"`__{name}_plain`"
    units = f"cast({num} * {10 ** INPUT_SCALE} as decimal(38,0))"
    exact = (
        f"cast(cast(signum({units}) as bigint) * ((abs({units}) * 2 + {den} * {unit}) div ({den} * {2 * unit}))"
        f" as double) / {10 ** digits}"
    )
    twice = f"try_multiply(abs({fast}), 2)"
    quick = (
        f"cast(cast(signum({fast}) as bigint) * (try_add({twice}, {den} * {unit}) div ({den} * {2 * unit})) as double)"
        f" / {10 ** digits}"
    )
    return F.expr(
        f"CASE WHEN coalesce({nan}, false) THEN double('NaN') "
        f"WHEN {den} IS NULL OR {den} = 0 THEN CAST(NULL AS DOUBLE) "
        f"WHEN NOT coalesce({big}, false) AND try_add({twice}, {den} * {unit}) IS NOT NULL THEN {quick} "
        f"WHEN coalesce({wide}, false) OR {num} IS NULL OR abs({num}) >= {EXACT_LIMIT} THEN round({plain}, {digits}) "
        f"ELSE {exact} END"
    ).alias(name)


def percent(part: str, whole: str, digits: int = 2) -> Column:
    """100 * part / whole for non-negative integer columns, rounded half up.

    NULL when ``whole`` is 0 or NULL. Both arguments are column names.
    """
    scale = 100 * 10 ** digits
    return F.expr(
        f"CASE WHEN `{whole}` IS NULL OR `{whole}` = 0 THEN CAST(NULL AS DOUBLE) "
        f"ELSE cast((cast(`{part}` as decimal(38,0)) * {2 * scale} + `{whole}`) "
        f"div (cast(`{whole}` as decimal(38,0)) * 2) as double) / {10 ** digits} END"
    )
