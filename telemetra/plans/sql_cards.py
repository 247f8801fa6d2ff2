"""The dashboard cards as SQL table functions, for dashboards and notebooks that speak SQL.

    SELECT * FROM sensor_health_at(TIMESTAMP '2026-02-14 11:30:00') WHERE health_pct < 50

They read the stored tables through views, take the clock as an argument and return the
same rows as the DataFrame cards, in no order.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from telemetra.plans.dashboard import DEFAULT_AS_OF
from telemetra.plans.sqltext import percent_sql, utc_sql
from telemetra.session import use_utc
from telemetra.sources.tables import register_views


def _mean(x: str) -> str:
    """Exact mean rounded half away from zero to 2 places; NaN if any value is."""
    units = f"CAST(round(nanvl({x}, CAST(NULL AS DOUBLE)) * 1000000) AS DECIMAL(38, 0))"
    total, count = f"sum({units})", f"count(nanvl({x}, CAST(NULL AS DOUBLE)))"
    rounded = f"CAST(sign({total}) AS INT) * ((2 * abs({total}) + {count} * 10000) DIV (2 * {count} * 10000))"
    return f"CASE WHEN bool_or(isnan({x})) THEN double('NaN') WHEN {count} > 0 THEN CAST({rounded} AS DOUBLE) / 100 END"


CARDS = {
    "recent_metrics_at": ("as_of TIMESTAMP", "sensor_id STRING, location STRING, avg_temperature DOUBLE, avg_humidity DOUBLE, event_count BIGINT, window_start TIMESTAMP", """
        SELECT sensor_id, location, avg_temperature, avg_humidity, event_count, window_start
        FROM sensor_metrics WHERE window_start >= as_of - INTERVAL 5 MINUTES"""),
    "sensor_health_at": ("as_of TIMESTAMP", "sensor_id STRING, location STRING, active_count BIGINT, degraded_count BIGINT, offline_count BIGINT, total_event_count BIGINT, health_pct DOUBLE", """
        SELECT *, CASE WHEN total > 0 THEN CAST((20000 * CAST(active AS DECIMAL(38, 0)) + total) DIV (2 * total) AS DOUBLE) / 100 END
        FROM (SELECT sensor_id, location, sum(active_count) active, sum(degraded_count), sum(offline_count), sum(event_count) total
              FROM sensor_metrics WHERE window_start >= as_of - INTERVAL 1 HOUR GROUP BY sensor_id, location)"""),
    "location_trends_at": ("as_of TIMESTAMP", "window_start TIMESTAMP, location STRING, avg_temperature DOUBLE, avg_humidity DOUBLE", f"""
        SELECT window_start, location, {_mean('avg_temperature')}, {_mean('avg_humidity')}
        FROM sensor_metrics WHERE window_start >= as_of - INTERVAL 24 HOURS GROUP BY window_start, location"""),
}


def register_cards(spark: SparkSession, base: str) -> None:
    """Makes the stored tables below ``base`` and the cards available to ``spark.sql``."""
    use_utc(spark)
    register_views(spark, base)
    for name, (arguments, columns, query) in CARDS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS TABLE ({columns}) RETURN {query}")


def health_drops(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, since: timedelta = timedelta(hours=24)) -> DataFrame:
    """Sensors whose active share over the last hour is below their share since a day
    before: the card has no upper bound, so an earlier clock takes in all that followed."""
    register_cards(spark, base)
    return spark.sql("""
        SELECT a.sensor_id, a.location, b.health_pct AS health_before, a.health_pct AS health_now, a.total_event_count AS events_now
        FROM sensor_health_at(:now) a JOIN sensor_health_at(:before) b ON a.sensor_id = b.sensor_id AND a.location <=> b.location
        WHERE a.health_pct < b.health_pct
    """, args={"now": as_of, "before": as_of - since})


HEALTH_DROPS_SQL = f"""
WITH h AS (
  SELECT sensor_id, location, late, CAST(sum(event_count) AS BIGINT) AS events_now,
         {percent_sql('CAST(sum(active_count) AS BIGINT)', 'CAST(sum(event_count) AS BIGINT)')} AS health
  FROM sensor_metrics, (VALUES (true), (false)) t(late)
  WHERE {utc_sql('window_start')} >= CASE WHEN late THEN TIMESTAMP '2026-02-14 10:30:00' ELSE TIMESTAMP '2026-02-13 10:30:00' END
  GROUP BY ALL)
SELECT a.sensor_id, a.location, b.health AS health_before, a.health AS health_now, a.events_now
FROM h a JOIN h b ON a.late AND NOT b.late AND a.sensor_id = b.sensor_id AND a.location IS NOT DISTINCT FROM b.location
WHERE a.health < b.health
"""
