"""Jobs that check, clean and prune the logs, and that parse and screen the raw feed."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth import session
from fleethealth.operators import quality as Q
from fleethealth.operators.anomalies import sensor_anomalies as sensor_anomalies_of
from fleethealth.operators.onset import drift_onset
from fleethealth.sources import feed as FD
from fleethealth.sources.tables import read_table

log = logging.getLogger(__name__)

# Readings older than this are removed by the default retention run.
DEFAULT_RETENTION_CUTOFF = dt.datetime(2026, 4, 1)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, name)


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row breaking the log schema, with its violation codes, over all three logs."""
    t = _t(spark, tables_dir, "telemetry_logs")
    p = _t(spark, tables_dir, "prediction_logs")
    a = _t(spark, tables_dir, "alerts")
    return (
        Q.validate_rows(t, "telemetry_logs")
        .unionByName(Q.validate_rows(p, "prediction_logs", parent_ids=t))
        .unionByName(Q.validate_rows(a, "alerts"))
    )


VALIDATE_ROWS_SQL = """
WITH t AS (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM telemetry_logs),
p AS (SELECT *, count(*) OVER (PARTITION BY id) AS copies,
        telemetry_id IS NOT NULL AND telemetry_id NOT IN (SELECT id FROM telemetry_logs WHERE id IS NOT NULL) AS dangling
      FROM prediction_logs),
a AS (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM alerts),
v AS (
  SELECT 'telemetry_logs' AS "table", id, list_filter([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN timestamp IS NULL THEN 'not_null:timestamp' END,
    CASE WHEN unit_number IS NULL THEN 'not_null:unit_number' END, CASE WHEN time_in_cycles IS NULL THEN 'not_null:time_in_cycles' END,
    CASE WHEN id IS NOT NULL AND copies > 1 THEN 'primary_key' END], lambda x: x IS NOT NULL) AS vs FROM t
  UNION ALL
  SELECT 'prediction_logs', id, list_filter([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN unit_number IS NULL THEN 'not_null:unit_number' END,
    CASE WHEN failure_probability IS NULL THEN 'not_null:failure_probability' END,
    CASE WHEN predicted_label IS NULL THEN 'not_null:predicted_label' END,
    CASE WHEN model_version IS NULL THEN 'not_null:model_version' END, CASE WHEN timestamp IS NULL THEN 'not_null:timestamp' END,
    CASE WHEN length(model_version) > 50 THEN 'length:model_version' END,
    CASE WHEN id IS NOT NULL AND copies > 1 THEN 'primary_key' END,
    CASE WHEN dangling THEN 'foreign_key:telemetry_id' END], lambda x: x IS NOT NULL) FROM p
  UNION ALL
  SELECT 'alerts', id, list_filter([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN timestamp IS NULL THEN 'not_null:timestamp' END,
    CASE WHEN unit_number IS NULL THEN 'not_null:unit_number' END, CASE WHEN severity IS NULL THEN 'not_null:severity' END,
    CASE WHEN message IS NULL THEN 'not_null:message' END, CASE WHEN resolved IS NULL THEN 'not_null:resolved' END,
    CASE WHEN length(severity) > 20 THEN 'length:severity' END,
    CASE WHEN id IS NOT NULL AND copies > 1 THEN 'primary_key' END], lambda x: x IS NOT NULL) FROM a)
SELECT "table", id, list_sort(vs) AS violations FROM v WHERE len(vs) > 0
"""


def telemetry_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clean telemetry log, written as a new table and read back."""
    clean = Q.telemetry_dedup(_t(spark, tables_dir, "telemetry_logs"))
    out = session.run_folder(spark, "telemetry_clean")
    clean.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def duplicate_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycles a unit logged more than once under different ids."""
    return Q.duplicate_reading_report(_t(spark, tables_dir, "telemetry_logs"))


DUPLICATE_READING_REPORT_SQL = """
SELECT unit_number, time_in_cycles, CAST(count(DISTINCT id) AS BIGINT) AS readings, list_sort(list(DISTINCT id)) AS ids
FROM telemetry_logs WHERE time_in_cycles IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
"""


def late_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings logged after a higher cycle of their unit, with the delay."""
    return Q.late_reading_report(_t(spark, tables_dir, "telemetry_logs"))


LATE_READING_REPORT_SQL = """
WITH r AS (SELECT DISTINCT id, unit_number, time_in_cycles, timestamp FROM telemetry_logs WHERE time_in_cycles IS NOT NULL),
e AS (SELECT *, min(timestamp) OVER (PARTITION BY unit_number ORDER BY time_in_cycles DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earliest FROM r)
SELECT id, unit_number, time_in_cycles, timestamp, CAST(epoch_us(timestamp) - epoch_us(earliest) AS DOUBLE) / 1000000 AS delay_seconds
FROM e WHERE earliest < timestamp
"""


def cascade_delete_readings(spark: SparkSession, tables_dir: str, before: dt.datetime = DEFAULT_RETENTION_CUTOFF) -> DataFrame:
    """Delete readings older than ``before`` with their predictions; write both logs as new snapshots.

    Returns the kept ids of both tables. Removed counts are logged and written beside the snapshots.
    """
    t = _t(spark, tables_dir, "telemetry_logs")
    p = _t(spark, tables_dir, "prediction_logs")
    kept_t, kept_p, removed = Q.cascade_delete(t, p, before)
    out = session.run_folder(spark, "retention")
    kept_t.write.mode("errorifexists").parquet(f"{out}/telemetry_logs")
    kept_p.write.mode("errorifexists").parquet(f"{out}/prediction_logs")
    nt = spark.read.parquet(f"{out}/telemetry_logs")
    np_ = spark.read.parquet(f"{out}/prediction_logs")
    removed_p = p.join(removed.withColumnRenamed("id", "telemetry_id"), "telemetry_id", "left_semi")
    counts = spark.createDataFrame(
        [("telemetry_logs", removed.count()), ("prediction_logs", removed_p.count())], "table string, removed long"
    )
    counts.coalesce(1).write.mode("errorifexists").parquet(f"{out}/removed_counts")
    log.info("retention removed %s", {r["table"]: r["removed"] for r in counts.collect()})
    return (
        nt.select(F.lit("telemetry_logs").alias("table"), "id").distinct()
        .unionByName(np_.select(F.lit("prediction_logs").alias("table"), "id"))
    )


CASCADE_DELETE_READINGS_SQL = """
WITH removed AS (SELECT DISTINCT id FROM telemetry_logs WHERE timestamp < TIMESTAMP '2026-04-01 00:00:00')
SELECT DISTINCT 'telemetry_logs' AS "table", id FROM telemetry_logs WHERE id NOT IN (SELECT id FROM removed)
UNION ALL
SELECT 'prediction_logs', id FROM prediction_logs WHERE telemetry_id IS NULL OR telemetry_id NOT IN (SELECT id FROM removed)
"""


def parse_telemetry_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed message parsed into a typed reading, with a validity flag."""
    parsed = FD.parse_readings(_t(spark, tables_dir, "reading_feed"))
    return parsed.drop("reason")


def feed_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed messages and deliveries per reason."""
    return FD.quarantine_report(FD.parse_readings(_t(spark, tables_dir, "reading_feed")))


def stuck_sensor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings at which a model sensor has shown one exact value over the unit's last five readings."""
    return Q.stuck_sensor_report(_t(spark, tables_dir, "telemetry_logs"))


STUCK_SENSOR_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT id, unit_number, time_in_cycles, '{s}' AS sensor, lo AS value FROM (
      SELECT id, unit_number, time_in_cycles,
        count(v) OVER w AS n, min(v) OVER w AS lo, max(v) OVER w AS hi
      FROM (SELECT DISTINCT id, unit_number, time_in_cycles, CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS v
            FROM telemetry_logs WHERE time_in_cycles IS NOT NULL) r
      WINDOW w AS (PARTITION BY unit_number ORDER BY time_in_cycles, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
    WHERE n = 5 AND lo = hi"""
    for s in ("sensor_2", "sensor_3", "sensor_4", "sensor_7", "sensor_8", "sensor_11", "sensor_12",
              "sensor_13", "sensor_15", "sensor_17", "sensor_20", "sensor_21")
)


def sensor_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor values unlike those of healthy machines under the same conditions, written as a log of their own."""
    found = sensor_anomalies_of(_t(spark, tables_dir, "telemetry_logs"), read_table(spark, tables_dir, "run_history"))
    out = session.run_folder(spark, "sensor_anomalies")
    found.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


_SENSORS_SQL = ", ".join(f"sensor_{i}" for i in range(1, 22))
SENSOR_ANOMALIES_SQL = f"""
WITH h AS (SELECT *, max(time_in_cycles) OVER (PARTITION BY dataset, unit_number) - time_in_cycles AS rul FROM run_history),
hl AS (UNPIVOT (SELECT round(op_setting_1) AS p, round(op_setting_3) AS q, {_SENSORS_SQL} FROM h WHERE rul > 30 AND isfinite(op_setting_1) AND isfinite(op_setting_3))
       ON {_SENSORS_SQL} INTO NAME sensor VALUE v),
b AS (SELECT p, q, sensor, avg(v) AS mean, stddev_pop(v) AS std, min(v) AS low, max(v) AS high FROM hl WHERE isfinite(v) GROUP BY ALL),
t AS (UNPIVOT (SELECT DISTINCT id, unit_number, time_in_cycles, round(op_setting_1) AS p, round(op_setting_3) AS q, {_SENSORS_SQL}
               FROM telemetry_logs WHERE isfinite(op_setting_1) AND isfinite(op_setting_3)) ON {_SENSORS_SQL} INTO NAME sensor VALUE v)
SELECT id, unit_number, time_in_cycles, CAST(replace(sensor, 'sensor_', '') AS INTEGER) AS sensor, v AS value,
  CASE WHEN low < high THEN mean ELSE low END AS expected, CASE WHEN low < high THEN (v - mean) / std END AS deviations
FROM t JOIN b USING (p, q, sensor)
WHERE isfinite(v) AND CASE WHEN low < high THEN abs(v - mean) > 3 * std ELSE v <> low END
"""


def sensor_drift_onset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each sensor of each live machine began to drift from its healthy level, and when that showed."""
    return drift_onset(_t(spark, tables_dir, "telemetry_logs"), read_table(spark, tables_dir, "run_history"))
