"""Alerts: raising them from predictions, resolving them, and reporting on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.operators.evaluation import lower_quantile
from fleethealth.operators.ranking import global_rank
from fleethealth.functions import alert_message, normalise_severity, risk_status, severity_or_null
from fleethealth.schemas import CRITICAL_THRESHOLD, UNIT, WARNING_THRESHOLD


def risk_status_of(predictions: DataFrame, warning: float = WARNING_THRESHOLD, critical: float = CRITICAL_THRESHOLD) -> DataFrame:
    """Each prediction with its status: NORMAL, WARNING or CRITICAL (inclusive thresholds)."""
    return predictions.select(
        "id", UNIT, "failure_probability", risk_status("failure_probability", warning, critical).alias("status")
    )


def raise_alerts(predictions: DataFrame, warning: float = WARNING_THRESHOLD, critical: float = CRITICAL_THRESHOLD) -> DataFrame:
    """One unresolved alert per prediction at warning level or above, at its highest severity."""
    sev = severity_or_null("failure_probability", warning, critical)
    return (
        predictions.select(
            F.col("id").alias("prediction_id"), "timestamp", UNIT, sev.alias("severity")
        )
        .filter(F.col("severity").isNotNull())
        .select(
            "prediction_id",
            "timestamp",
            UNIT,
            "severity",
            alert_message(F.col("severity"), F.col(UNIT)).alias("message"),
            F.lit(False).alias("resolved"),
        )
    )


def first_resolutions(resolutions: DataFrame) -> DataFrame:
    """Earliest resolution time per alert id, whichever action resolved it."""
    return resolutions.groupBy("alert_id").agg(F.min("resolved_at").alias("resolved_at"))


def resolve_alerts(alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Apply resolve and clear-all actions: an alert is resolved when flagged or named by any action.

    Idempotent: repeated actions collapse to the earliest time, and no alert reopens. Actions for
    unknown ids are dropped by the left join. The resolutions are pre-aggregated to one row per
    alert id before the join.
    """
    first = first_resolutions(resolutions)
    return alerts.join(first, alerts["id"] == first["alert_id"], "left").select(
        alerts["id"],
        alerts["timestamp"],
        alerts[UNIT],
        alerts["severity"],
        alerts["message"],
        (alerts["resolved"] | first["alert_id"].isNotNull()).alias("resolved"),
        first["resolved_at"],
    )


def list_alerts(alerts: DataFrame, active_only: bool = True, limit: int | None = None) -> DataFrame:
    """Active (or all) alerts newest first, ranked from 1, optionally cut at ``limit``."""
    df = alerts.filter(~F.col("resolved")) if active_only else alerts
    order = [F.col("timestamp").desc(), F.col("id").desc()]
    cols = ["id", "timestamp", UNIT, "severity", "message"]
    ranked = global_rank(df.select(*cols), order, limit=limit)
    return ranked.select("rank", *cols)


def open_alerts_by_severity(alerts: DataFrame) -> DataFrame:
    """Unresolved alerts and affected units per normalised severity."""
    return (
        alerts.filter(~F.col("resolved"))
        .groupBy(normalise_severity("severity").alias("severity"))
        .agg(F.count(F.lit(1)).alias("open_alerts"), F.countDistinct(UNIT).alias("units"))
    )


def alert_severity_daily(alerts: DataFrame) -> DataFrame:
    """Alerts raised per UTC day and normalised severity, with how many are still open."""
    return alerts.groupBy(
        F.to_date("timestamp").alias("day"), normalise_severity("severity").alias("severity")
    ).agg(F.count(F.lit(1)).alias("alerts"), F.count_if(~F.col("resolved")).alias("open"))


def alert_resolution_times(alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Count, mean and lower-median hours from alert to its first resolution, per severity.

    Clock skew can put a resolution before its alert; such times count as 0. The median is the
    value at position ceil(n/2), found by an exact bucketed selection so no task holds all
    resolution times of a severity.
    """
    first = first_resolutions(resolutions)
    hours = F.greatest(
        F.lit(0.0),
        (F.unix_micros(F.col("resolved_at").cast("timestamp")) - F.unix_micros(F.col("timestamp").cast("timestamp"))).cast("double")
        / F.lit(3_600_000_000.0),
    )
    timed = alerts.join(first, alerts["id"] == first["alert_id"], "inner").select(
        normalise_severity("severity").alias("severity"), hours.alias("hours")
    )
    summary = timed.groupBy("severity").agg(
        F.count(F.lit(1)).alias("resolved_alerts"), F.avg("hours").alias("mean_hours")
    )
    median = lower_quantile(timed, "hours", ["severity"], 0.5, out="median_hours")
    return summary.join(median, "severity", "left").select("severity", "resolved_alerts", "mean_hours", "median_hours")


def alert_incidents(alerts: DataFrame, resolutions: DataFrame, gap_hours: float = 24) -> DataFrame:
    """Each unit's alerts folded into incidents: an alert within ``gap_hours`` of the last one joins it.

    Session windows are merged in every task before the exchange, so a unit that raises a large share
    of all alerts sends its incidents, not its alerts.
    """
    resolved = resolutions.select(F.col("alert_id").alias("id")).distinct().withColumn("_done", F.lit(True))
    still_open = ~F.col("resolved") & F.col("_done").isNull()
    # A window lasts as long as the gap, and one that starts where another ends is merged with it.
    incident = F.session_window("timestamp", f"{round(gap_hours * 3_600_000_000)} microseconds")
    return (
        alerts.select("id", "timestamp", UNIT, "severity", "resolved").join(resolved, "id", "left")
        .groupBy(UNIT, incident.alias("_incident"))
        .agg(
            F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("alerts"),
            F.count_if(normalise_severity("severity") == "CRITICAL").alias("critical_alerts"), F.count_if(still_open).alias("open_alerts"),
        )
        .drop("_incident")
    )
