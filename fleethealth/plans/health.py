"""Jobs over the stored logs that report machine and fleet health.

Each job takes the folder that holds the tables and returns a DataFrame. The SQL constants state
the same results in plain SQL over tables of the same names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth import session
from fleethealth.functions import risk_status as status_of
from fleethealth.operators import health as H
from fleethealth.operators import history as HI
from fleethealth.operators import kpis as K
from fleethealth.operators import reports as R
from fleethealth.operators.alerts import risk_status_of
from fleethealth.operators.similar import similar_past_failures as nearest_failures
from fleethealth.operators.survival import survival_curve
from fleethealth.sources.tables import read_table
from fleethealth.schemas import MODEL_SENSORS, UNIT, WARNING_THRESHOLD

SUMMARY_VIEW = "machine_health_summary"


def _logs(spark: SparkSession, tables_dir: str):
    session.configure(spark)
    return (
        read_table(spark, tables_dir, "telemetry_logs"),
        read_table(spark, tables_dir, "prediction_logs"),
        read_table(spark, tables_dir, "alerts"),
    )


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-machine health summary as a DataFrame."""
    return H.machine_health_summary(*_logs(spark, tables_dir))


def machine_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-machine health summary, also published as the temporary view ``machine_health_summary``."""
    summary(spark, tables_dir).createOrReplaceTempView(SUMMARY_VIEW)
    return spark.table(SUMMARY_VIEW)


MACHINE_HEALTH_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT id, unit_number, time_in_cycles FROM telemetry_logs),
pr AS (SELECT telemetry_id, count(*) AS n, sum(failure_probability) AS s
       FROM prediction_logs WHERE telemetry_id IS NOT NULL GROUP BY telemetry_id),
roll AS (SELECT r.unit_number, max(r.time_in_cycles) AS total_cycles,
                sum(pr.s) / nullif(sum(coalesce(pr.n, 0)), 0) AS avg_failure_probability,
                sum(greatest(1, coalesce(pr.n, 0))) AS joined
         FROM r LEFT JOIN pr ON r.id = pr.telemetry_id GROUP BY r.unit_number),
cur AS (SELECT unit_number, failure_probability FROM prediction_logs
        QUALIFY row_number() OVER (PARTITION BY unit_number ORDER BY timestamp DESC, id DESC) = 1),
op AS (SELECT unit_number, count(*) FILTER (WHERE NOT resolved) AS open_n FROM alerts GROUP BY unit_number)
SELECT CAST(roll.unit_number AS INTEGER) AS unit_number, CAST(roll.total_cycles AS INTEGER) AS total_cycles,
       roll.avg_failure_probability, cur.failure_probability AS current_failure_probability,
       CAST(coalesce(op.open_n, 0) AS BIGINT) AS open_alerts_count,
       CAST(coalesce(op.open_n, 0) * roll.joined AS BIGINT) AS open_alerts_joined_rows
FROM roll LEFT JOIN cur ON roll.unit_number = cur.unit_number
LEFT JOIN op ON roll.unit_number = op.unit_number
"""


def _on_summary(select_sql: str) -> str:
    return f"WITH s AS ({MACHINE_HEALTH_SUMMARY_SQL}) {select_sql}"


def fleet_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: units per risk status, open alerts, health index, MTBF, availability and OEE."""
    return K.fleet_stats(summary(spark, tables_dir))


FLEET_KPI_REPORT_SQL = _on_summary("""
SELECT CAST(count(*) AS BIGINT) AS units,
  CAST(count(*) FILTER (WHERE coalesce(current_failure_probability, 0) < 0.35) AS BIGINT) AS normal_units,
  CAST(count(*) FILTER (WHERE current_failure_probability >= 0.35 AND current_failure_probability < 0.7) AS BIGINT) AS warning_units,
  CAST(count(*) FILTER (WHERE current_failure_probability >= 0.7) AS BIGINT) AS critical_units,
  CAST(coalesce(sum(open_alerts_count), 0) AS BIGINT) AS open_alerts,
  CASE WHEN count(*) = 0 THEN 100.0 ELSE CAST(count(*) - count(*) FILTER (WHERE current_failure_probability >= 0.7) AS DOUBLE) / count(*) * 100 END AS health_index,
  CASE WHEN count(*) = 0 THEN NULL ELSE CAST(sum(total_cycles) AS DOUBLE) / greatest(count(*) FILTER (WHERE current_failure_probability >= 0.7), 1) END AS mtbf,
  avg(CAST(total_cycles AS DOUBLE)) / 300 AS availability,
  avg(CAST(total_cycles AS DOUBLE)) / 300 * 0.95 * 0.99 * 100 AS oee
FROM s
""")


def system_health_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the fleet not at critical risk, as a percentage."""
    return K.system_health_index(summary(spark, tables_dir))


SYSTEM_HEALTH_INDEX_SQL = _on_summary("""
SELECT CASE WHEN count(DISTINCT unit_number) = 0 THEN 100.0 ELSE
  CAST(count(DISTINCT unit_number) - count(DISTINCT CASE WHEN current_failure_probability >= 0.7 THEN unit_number END) AS DOUBLE)
  / count(DISTINCT unit_number) * 100 END AS health_index FROM s
""")


def mtbf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet mean time between failures as the dashboard defines it."""
    return K.mtbf(summary(spark, tables_dir))


MTBF_SQL = _on_summary("""
SELECT CASE WHEN count(*) = 0 THEN NULL ELSE CAST(sum(total_cycles) AS DOUBLE)
  / greatest(count(*) FILTER (WHERE current_failure_probability >= 0.7), 1) END AS mtbf FROM s
""")


def availability_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cycles run per unit over 300 scheduled cycles, uncapped."""
    return K.availability_rate(summary(spark, tables_dir))


AVAILABILITY_RATE_SQL = _on_summary("SELECT avg(CAST(total_cycles AS DOUBLE)) / 300 AS availability FROM s")


def oee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability x performance 0.95 x quality 0.99, as a percentage."""
    return K.oee(summary(spark, tables_dir))


OEE_SQL = _on_summary("SELECT avg(CAST(total_cycles AS DOUBLE)) / 300 * 0.95 * 0.99 * 100 AS oee FROM s")


def at_risk_units_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units at warning or critical risk now, with their open alerts."""
    s = summary(spark, tables_dir)
    p = F.col("current_failure_probability")
    return s.filter(p >= F.lit(WARNING_THRESHOLD)).select(
        UNIT, status_of(p).alias("status"), "current_failure_probability", "total_cycles", "open_alerts_count"
    )


AT_RISK_UNITS_NOW_SQL = _on_summary("""
SELECT unit_number, CASE WHEN current_failure_probability >= 0.7 THEN 'CRITICAL' ELSE 'WARNING' END AS status,
  current_failure_probability, total_cycles, open_alerts_count FROM s WHERE current_failure_probability >= 0.35
""")


def unit_total_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest cycle reached and distinct readings per unit."""
    return H.unit_total_cycles(read_table(spark, tables_dir, "telemetry_logs"))


UNIT_TOTAL_CYCLES_SQL = """
SELECT unit_number, CAST(max(time_in_cycles) AS INTEGER) AS total_cycles, CAST(count(DISTINCT id) AS BIGINT) AS readings
FROM telemetry_logs GROUP BY unit_number
"""


def unit_average_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean probability per unit over predictions linked to its readings."""
    t, p, _ = _logs(spark, tables_dir)
    return H.unit_average_risk(t, p)


UNIT_AVERAGE_RISK_SQL = """
WITH r AS (SELECT DISTINCT id, unit_number FROM telemetry_logs)
SELECT r.unit_number, avg(p.failure_probability) AS avg_failure_probability, CAST(count(p.id) AS BIGINT) AS predictions
FROM r LEFT JOIN prediction_logs p ON p.telemetry_id = r.id GROUP BY r.unit_number
"""


def open_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and total alerts per unit, by the stored flag."""
    return H.open_alert_counts(read_table(spark, tables_dir, "alerts"))


OPEN_ALERT_COUNTS_SQL = """
SELECT unit_number, CAST(count(*) FILTER (WHERE NOT resolved) AS BIGINT) AS open_alerts, CAST(count(*) AS BIGINT) AS total_alerts
FROM alerts GROUP BY unit_number
"""


def latest_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's current prediction: latest timestamp, ties to the highest id."""
    return H.latest_prediction(read_table(spark, tables_dir, "prediction_logs"))


LATEST_PREDICTION_SQL = """
SELECT unit_number, id, telemetry_id, failure_probability, model_version, timestamp FROM prediction_logs
QUALIFY row_number() OVER (PARTITION BY unit_number ORDER BY timestamp DESC, id DESC) = 1
"""


def telemetry_prediction_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with each prediction made from it, or NULLs when it has none."""
    t, p, _ = _logs(spark, tables_dir)
    return H.telemetry_prediction_join(t, p)


TELEMETRY_PREDICTION_JOIN_SQL = """
WITH r AS (SELECT DISTINCT id, unit_number, time_in_cycles FROM telemetry_logs)
SELECT r.id, r.unit_number, r.time_in_cycles, p.id AS prediction_id, p.failure_probability, p.model_version
FROM r LEFT JOIN prediction_logs p ON p.telemetry_id = r.id
"""


def risk_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prediction classified NORMAL, WARNING or CRITICAL."""
    return risk_status_of(read_table(spark, tables_dir, "prediction_logs"))


RISK_STATUS_SQL = """
SELECT id, unit_number, failure_probability,
  CASE WHEN failure_probability >= 0.7 THEN 'CRITICAL' WHEN failure_probability >= 0.35 THEN 'WARNING' ELSE 'NORMAL' END AS status
FROM prediction_logs
"""


def top_riskiest_units(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` units with the highest current failure probability."""
    session.configure(spark)
    return R.top_riskiest_units(read_table(spark, tables_dir, "prediction_logs"), k)


TOP_RISKIEST_UNITS_SQL = """
WITH cur AS (SELECT unit_number, failure_probability FROM prediction_logs
  QUALIFY row_number() OVER (PARTITION BY unit_number ORDER BY timestamp DESC, id DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY failure_probability DESC, unit_number) AS INTEGER) AS rank, unit_number,
  failure_probability AS current_failure_probability,
  CASE WHEN failure_probability >= 0.7 THEN 'CRITICAL' WHEN failure_probability >= 0.35 THEN 'WARNING' ELSE 'NORMAL' END AS status
FROM cur ORDER BY failure_probability DESC, unit_number LIMIT 10
"""


def unit_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a unit's risk status over its predictions in time order."""
    session.configure(spark)
    return R.unit_status_transitions(read_table(spark, tables_dir, "prediction_logs"))


UNIT_STATUS_TRANSITIONS_SQL = """
WITH s AS (SELECT id, unit_number, timestamp,
  CASE WHEN failure_probability >= 0.7 THEN 'CRITICAL' WHEN failure_probability >= 0.35 THEN 'WARNING' ELSE 'NORMAL' END AS status
  FROM prediction_logs),
l AS (SELECT *, lag(status) OVER (PARTITION BY unit_number ORDER BY timestamp, id) AS prev FROM s)
SELECT id AS prediction_id, unit_number, timestamp, prev AS from_status, status AS to_status
FROM l WHERE prev IS NULL OR prev <> status
"""


def daily_fleet_kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet health as it stood at the end of each day of the telemetry span."""
    t, p, a = _logs(spark, tables_dir)
    return R.daily_fleet_kpi_history(t, p, a, read_table(spark, tables_dir, "alert_resolutions"))


DAILY_FLEET_KPI_HISTORY_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(CAST(timestamp AS DATE)), max(CAST(timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
              FROM telemetry_logs),
u AS (SELECT d.day, count(DISTINCT t.unit_number) AS units FROM days d
      JOIN telemetry_logs t ON CAST(t.timestamp AS DATE) <= d.day GROUP BY d.day),
lp AS (SELECT d.day, p.unit_number, p.failure_probability FROM days d
       JOIN prediction_logs p ON CAST(p.timestamp AS DATE) <= d.day
       QUALIFY row_number() OVER (PARTITION BY d.day, p.unit_number ORDER BY p.timestamp DESC, p.id DESC) = 1),
firsts AS (SELECT unit_number, min(CAST(timestamp AS DATE)) AS first_day FROM telemetry_logs GROUP BY unit_number),
c AS (SELECT lp.day, count(*) AS critical_units FROM lp JOIN firsts f ON f.unit_number = lp.unit_number AND f.first_day <= lp.day
      WHERE lp.failure_probability >= 0.7 GROUP BY lp.day),
res AS (SELECT alert_id, min(resolved_at) AS first_res FROM alert_resolutions GROUP BY alert_id),
o AS (SELECT d.day, count(a.id) AS open_alerts FROM days d
      JOIN alerts a ON CAST(a.timestamp AS DATE) <= d.day
      LEFT JOIN res ON res.alert_id = a.id
      WHERE res.first_res IS NULL OR CAST(res.first_res AS DATE) > d.day GROUP BY d.day)
SELECT days.day, CAST(coalesce(u.units, 0) AS BIGINT) AS units, CAST(coalesce(c.critical_units, 0) AS BIGINT) AS critical_units,
  CASE WHEN coalesce(u.units, 0) = 0 THEN 100.0 ELSE CAST(u.units - coalesce(c.critical_units, 0) AS DOUBLE) / u.units * 100 END AS health_index,
  CAST(coalesce(o.open_alerts, 0) AS BIGINT) AS open_alerts
FROM days LEFT JOIN u ON u.day = days.day LEFT JOIN c ON c.day = days.day LEFT JOIN o ON o.day = days.day
"""


def unit_history(spark: SparkSession, tables_dir: str, last_n: int = 50) -> DataFrame:
    """Each unit's last ``last_n`` readings, oldest first, with their newest risk and chart sensors."""
    t, p, _ = _logs(spark, tables_dir)
    return HI.unit_history(t, p, last_n)


UNIT_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT id, unit_number, time_in_cycles,
             CASE WHEN isnan(sensor_2) THEN NULL ELSE sensor_2 END AS sensor_2,
             CASE WHEN isnan(sensor_4) THEN NULL ELSE sensor_4 END AS sensor_4,
             CASE WHEN isnan(sensor_11) THEN NULL ELSE sensor_11 END AS sensor_11,
             CASE WHEN isnan(sensor_12) THEN NULL ELSE sensor_12 END AS sensor_12
           FROM telemetry_logs WHERE time_in_cycles IS NOT NULL),
last AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY unit_number ORDER BY time_in_cycles DESC, id DESC) <= 50),
np AS (SELECT telemetry_id, failure_probability FROM prediction_logs WHERE telemetry_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY timestamp DESC, id DESC) = 1)
SELECT unit_number, CAST(row_number() OVER (PARTITION BY unit_number ORDER BY time_in_cycles, id) AS INTEGER) AS position,
  last.id, time_in_cycles, np.failure_probability, sensor_2, sensor_4, sensor_11, sensor_12
FROM last LEFT JOIN np ON np.telemetry_id = last.id
"""


def sensor_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form series of the charted sensors per unit."""
    session.configure(spark)
    return HI.sensor_trends(read_table(spark, tables_dir, "telemetry_logs"))


SENSOR_TRENDS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT unit_number, '{s}' AS sensor, time_in_cycles, id, CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS value "
    f"FROM telemetry_logs WHERE time_in_cycles IS NOT NULL"
    for s in ("sensor_2", "sensor_4", "sensor_11", "sensor_12")
)


def fleet_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of machines still running after each number of cycles; live machines are unfinished lives."""
    session.configure(spark)
    return survival_curve(read_table(spark, tables_dir, "run_history"), read_table(spark, tables_dir, "telemetry_logs"))


FLEET_SURVIVAL_CURVE_SQL = """
WITH e AS (SELECT max(time_in_cycles) AS cycle, 1 AS failed FROM run_history GROUP BY dataset, unit_number
           UNION ALL SELECT max(time_in_cycles), 0 FROM telemetry_logs GROUP BY unit_number),
c AS (SELECT cycle, CAST(sum(failed) AS BIGINT) AS failures, (SELECT count(*) FROM e x WHERE x.cycle >= e.cycle) AS at_risk FROM e WHERE cycle IS NOT NULL GROUP BY cycle),
s AS (SELECT *, product(1 - failures / at_risk) OVER w AS survival, sum(failures / nullif(at_risk * (at_risk - failures), 0)) OVER w AS v
      FROM c WHERE failures > 0 WINDOW w AS (ORDER BY cycle))
SELECT CAST(cycle AS INTEGER) AS cycle, at_risk, failures, survival, CASE WHEN survival > 0 THEN survival * sqrt(v) END AS standard_error FROM s
"""


def similar_past_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The past failures nearest to each live machine's last readings, and the life those machines had left."""
    session.configure(spark)
    return nearest_failures(read_table(spark, tables_dir, "telemetry_logs"), read_table(spark, tables_dir, "run_history"))


_SENSORS_SQL = ", ".join(MODEL_SENSORS)
SIMILAR_PAST_FAILURES_SQL = f"""
WITH h AS (SELECT *, max(time_in_cycles) OVER (PARTITION BY dataset, unit_number) AS last,
             CASE WHEN isfinite(op_setting_1) AND isfinite(op_setting_3) THEN [round(op_setting_1), round(op_setting_3)] END AS p FROM run_history),
hv AS (FROM (SELECT dataset, unit_number, time_in_cycles, last, p, {_SENSORS_SQL} FROM h) UNPIVOT INCLUDE NULLS (v FOR sensor IN ({_SENSORS_SQL}))),
b AS (SELECT p, sensor, avg(v) AS mean, stddev_pop(v) AS std FROM hv
      WHERE last - time_in_cycles > 30 AND p IS NOT NULL AND isfinite(v) GROUP BY ALL HAVING min(v) < max(v)),
hz AS (SELECT dataset, unit_number, time_in_cycles, last, sensor, avg(CASE WHEN isfinite(v) THEN (v - mean) / std END) OVER
         (PARTITION BY dataset, unit_number, sensor ORDER BY time_in_cycles RANGE BETWEEN 9 PRECEDING AND CURRENT ROW) AS z FROM hv LEFT JOIN b USING (p, sensor)),
past AS MATERIALIZED (SELECT dataset, unit_number AS past_unit, time_in_cycles AS cycle, last, list(z ORDER BY sensor) AS pattern
         FROM (SELECT DISTINCT ON (dataset, unit_number, time_in_cycles, sensor) * FROM hz) GROUP BY ALL HAVING count(z) = 12),
t AS (SELECT DISTINCT ON (id) *, [round(op_setting_1), round(op_setting_3)] AS p FROM telemetry_logs
      JOIN (SELECT unit_number, max(time_in_cycles) AS last FROM telemetry_logs GROUP BY unit_number) USING (unit_number)
      WHERE time_in_cycles > last - 10 AND isfinite(op_setting_1) AND isfinite(op_setting_3)),
tz AS (SELECT unit_number, sensor, avg((v - mean) / std) AS z FROM (SELECT unit_number, p, {_SENSORS_SQL} FROM t) UNPIVOT (v FOR sensor IN ({_SENSORS_SQL}))
       JOIN b USING (p, sensor) WHERE isfinite(v) GROUP BY ALL),
live AS (SELECT unit_number, list(z ORDER BY sensor) AS pattern FROM tz GROUP BY unit_number HAVING count(*) = 12),
n AS (SELECT unit_number, dataset, past_unit, any_value(last) AS last, min({{'d': list_distance(live.pattern, past.pattern), 'c': cycle}}) AS m FROM live, past GROUP BY ALL)
SELECT unit_number, CAST(row_number() OVER w AS INTEGER) AS rank, dataset, past_unit, m.c AS similar_cycle, last - m.c AS remaining_life, m.d AS distance
FROM n WINDOW w AS (PARTITION BY unit_number ORDER BY m.d, dataset, past_unit) QUALIFY rank <= 5
"""
