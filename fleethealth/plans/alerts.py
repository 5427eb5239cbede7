"""Jobs over the alert log: raising, listing, resolving and reporting alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleethealth import session
from fleethealth.operators import alerts as A
from fleethealth.operators.asof import machine_state_at
from fleethealth.schemas import CHART_SENSORS
from fleethealth.sources.tables import read_table


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, "alerts")


def raise_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unresolved alert per logged prediction at warning level or above."""
    session.configure(spark)
    return A.raise_alerts(read_table(spark, tables_dir, "prediction_logs"))


RAISE_ALERTS_SQL = """
SELECT id AS prediction_id, timestamp, unit_number,
  CASE WHEN failure_probability >= 0.7 THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
  (CASE WHEN failure_probability >= 0.7 THEN 'CRITICAL' ELSE 'WARNING' END) || ' risk on unit ' || CAST(unit_number AS VARCHAR) AS message,
  false AS resolved
FROM prediction_logs WHERE failure_probability >= 0.35
"""


def list_alerts(spark: SparkSession, tables_dir: str, active_only: bool = True, limit: int | None = None) -> DataFrame:
    """Active (or all) alerts newest first, ranked from 1, optionally cut at ``limit``."""
    return A.list_alerts(_alerts(spark, tables_dir), active_only, limit)


LIST_ALERTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC) AS INTEGER) AS rank, id, timestamp, unit_number, severity, message
FROM alerts WHERE NOT resolved
"""


def open_alerts_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open alerts and affected units per severity, whatever its case or padding."""
    return A.open_alerts_by_severity(_alerts(spark, tables_dir))


OPEN_ALERTS_BY_SEVERITY_SQL = """
SELECT upper(trim(severity)) AS severity, CAST(count(*) AS BIGINT) AS open_alerts, CAST(count(DISTINCT unit_number) AS BIGINT) AS units
FROM alerts WHERE NOT resolved GROUP BY 1
"""


def alert_severity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts raised per day and severity, and how many of them are still open."""
    return A.alert_severity_daily(_alerts(spark, tables_dir))


ALERT_SEVERITY_DAILY_SQL = """
SELECT CAST(timestamp AS DATE) AS day, upper(trim(severity)) AS severity, CAST(count(*) AS BIGINT) AS alerts,
  CAST(count(*) FILTER (WHERE NOT resolved) AS BIGINT) AS open
FROM alerts GROUP BY 1, 2
"""


def alert_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and lower-median hours from alert to first resolution, per severity."""
    a = _alerts(spark, tables_dir)
    return A.alert_resolution_times(a, read_table(spark, tables_dir, "alert_resolutions"))


ALERT_RESOLUTION_TIMES_SQL = """
WITH f AS (SELECT alert_id, min(resolved_at) AS first_res FROM alert_resolutions GROUP BY alert_id),
h AS (SELECT upper(trim(a.severity)) AS severity,
        greatest(0.0, CAST(epoch_us(f.first_res) - epoch_us(a.timestamp) AS DOUBLE) / 3600000000.0) AS hours
      FROM alerts a JOIN f ON f.alert_id = a.id)
SELECT severity, CAST(count(*) AS BIGINT) AS resolved_alerts, avg(hours) AS mean_hours,
  quantile_disc(hours, 0.5) AS median_hours
FROM h GROUP BY severity
"""


def alert_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply resolve and clear-all actions and write the result as a new alert snapshot."""
    a = _alerts(spark, tables_dir)
    resolved = A.resolve_alerts(a, read_table(spark, tables_dir, "alert_resolutions"))
    out = session.run_folder(spark, "alerts_resolved")
    resolved.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


ALERT_RESOLUTION_JOB_SQL = """
WITH f AS (SELECT alert_id, min(resolved_at) AS resolved_at FROM alert_resolutions GROUP BY alert_id)
SELECT a.id, a.timestamp, a.unit_number, a.severity, a.message, (a.resolved OR f.alert_id IS NOT NULL) AS resolved, f.resolved_at
FROM alerts a LEFT JOIN f ON f.alert_id = a.id
"""


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's repeated alerts folded into incidents, a day without alerts apart."""
    return A.alert_incidents(_alerts(spark, tables_dir), read_table(spark, tables_dir, "alert_resolutions"))


ALERT_INCIDENTS_SQL = """
WITH s AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 24 HOUR, true) AS starts
           FROM alerts WINDOW w AS (PARTITION BY unit_number ORDER BY timestamp, id)),
g AS (SELECT *, sum(starts::INT) OVER (PARTITION BY unit_number ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS n FROM s)
SELECT unit_number, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS alerts,
  count(*) FILTER (WHERE upper(trim(severity)) = 'CRITICAL') AS critical_alerts,
  count(*) FILTER (WHERE NOT resolved AND id NOT IN (SELECT alert_id FROM alert_resolutions)) AS open_alerts
FROM g GROUP BY unit_number, n
"""


def machine_state_at_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each machine was doing when an alert was raised: its last reading and prediction up to then."""
    tables = (read_table(spark, tables_dir, name) for name in ("telemetry_logs", "prediction_logs"))
    return machine_state_at(_alerts(spark, tables_dir), *tables, sensors=CHART_SENSORS)


MACHINE_STATE_AT_ALERTS_SQL = """
WITH r AS (SELECT a.id AS alert_id, arg_max(t, (t.timestamp, t.id)) AS t FROM alerts a JOIN telemetry_logs t ON t.unit_number = a.unit_number AND t.timestamp <= a.timestamp GROUP BY a.id),
p AS (SELECT a.id AS alert_id, arg_max(p.failure_probability, (p.timestamp, p.id)) AS failure_probability
      FROM alerts a JOIN prediction_logs p ON p.unit_number = a.unit_number AND p.timestamp <= a.timestamp GROUP BY a.id)
SELECT a.id AS alert_id, a.unit_number, a.timestamp AS raised_at, t.id AS reading_id, t.time_in_cycles,
  CAST(epoch_us(a.timestamp) - epoch_us(t.timestamp) AS DOUBLE) / 1000000 AS reading_age_seconds,
  t.sensor_2, t.sensor_4, t.sensor_11, t.sensor_12, failure_probability
FROM alerts a LEFT JOIN r ON a.id = r.alert_id LEFT JOIN p ON a.id = p.alert_id
"""
