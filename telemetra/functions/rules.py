"""Validation predicates built from a ``Rules`` spec.

Every predicate is total: it is TRUE or FALSE, never NULL, so a row always
lands on exactly one side of a quality split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetra.spec import SENSOR_RULES, Rules


def in_bounds(column: str, low: float, high: float) -> Column:
    """TRUE when the column is present, not NaN and inside [low, high]."""
    c = F.col(column)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & c.between(low, high), F.lit(False))


def passes(rules: Rules = SENSOR_RULES) -> Column:
    """TRUE when a row satisfies every rule."""
    cond = F.lit(True)
    for name in rules.required:
        cond = cond & F.col(name).isNotNull()
    for b in rules.bounds:
        cond = cond & in_bounds(b.column, b.low, b.high)
    return F.coalesce(cond, F.lit(False))


def failed_rules(rules: Rules = SENSOR_RULES) -> Column:
    """Array of the failed rule codes in rule order; empty for a valid row."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in rules.required]
    for b in rules.bounds:
        c = F.col(b.column)
        checks.append(F.when(c.isNull(), F.lit(f"{b.column}_null")))
        checks.append(
            F.when(c.isNotNull() & ~in_bounds(b.column, b.low, b.high), F.lit(f"{b.column}_range"))
        )
    return F.array_compact(F.array(*checks)).cast("array<string>")
