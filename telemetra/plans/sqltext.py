"""Pieces of DuckDB SQL shared by the SQL restatements of the plans.

The restatements express what a plan computes in plain SQL over the
stored tables registered as views under their names; tests run both and
compare. Timestamps are taken as UTC wall-clock values (``AT TIME ZONE
'UTC'``) so the answers do not depend on the SQL session's time zone.
"""

from __future__ import annotations


def utc_sql(col: str) -> str:
    """A timestamp-with-zone column as its UTC wall-clock value."""
    return f"({col} AT TIME ZONE 'UTC')"


def mean_sql(x: str, weight: str | None = None) -> str:
    """Mean of the non-null values of ``x`` rounded half away from zero to 2
    places from integer micro-units; NaN when any value is NaN."""
    finite = f"CASE WHEN NOT isnan({x}) THEN {x} END"
    units = f"CAST(round({finite} * 1000000) AS HUGEINT)"
    if weight is None:
        num, den = f"sum({units})", f"count({finite})"
    else:
        num = f"sum({units} * {weight})"
        den = f"sum(CASE WHEN NOT isnan({x}) THEN {weight} END)"
    return (
        f"(CASE WHEN bool_or(isnan({x})) THEN 'NaN'::DOUBLE "
        f"WHEN coalesce({den}, 0) = 0 THEN NULL "
        f"ELSE CAST(sign({num}) * ((2 * abs({num}) + {den} * 10000) // (2 * {den} * 10000)) AS DOUBLE) / 100 END)"
    )


def percent_sql(part: str, whole: str) -> str:
    """100 * part / whole for non-negative integers, rounded half up to 2 places."""
    return (
        f"(CASE WHEN coalesce({whole}, 0) = 0 THEN NULL "
        f"ELSE CAST((20000 * CAST({part} AS HUGEINT) + {whole}) // (2 * CAST({whole} AS HUGEINT)) AS DOUBLE) / 100 END)"
    )


def valid_sql(rules_pressure: tuple = (800, 1100), rules_ph: tuple = (0, 14)) -> str:
    """The cleanse rule as a SQL predicate (never NULL)."""
    def bound(c, lo, hi):
        return f"({c} IS NOT NULL AND NOT isnan({c}) AND {c} BETWEEN {lo} AND {hi})"

    return (
        "coalesce(sensor_id IS NOT NULL AND \"timestamp\" IS NOT NULL AND "
        f"{bound('humidity', 0, 100)} AND {bound('pressure', *rules_pressure)} AND {bound('ph', *rules_ph)}, false)"
    )
