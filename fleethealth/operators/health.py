"""Machine health: cycles run, mean and current risk, and open alerts per unit.

Everything is aggregated to one row per unit *before* any join. The view the dashboard reads
joins every reading to every alert of its unit and then groups, which multiplies the alert count
by the unit's row count and makes the join as large as readings x alerts; aggregating first keeps
each join at one row per unit, and partial (map-side) aggregation absorbs units that hold a large
share of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.schemas import CYCLE, UNIT


def telemetry_prediction_join(telemetry: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every reading with one row per prediction made from it, or one row of NULLs without any.

    Rows sharing an id are one reading. Predictions whose telemetry_id is NULL or matches no
    reading do not appear. Both sides are exchanged on the reading id, which spreads hot units.
    """
    r = telemetry.select("id", UNIT, CYCLE).dropDuplicates(["id"])
    p = predictions.filter(F.col("telemetry_id").isNotNull()).select(
        F.col("telemetry_id"), F.col("id").alias("prediction_id"), "failure_probability", "model_version"
    )
    return r.join(p, r["id"] == p["telemetry_id"], "left").select(
        r["id"], UNIT, CYCLE, "prediction_id", "failure_probability", "model_version"
    )


def unit_total_cycles(telemetry: DataFrame) -> DataFrame:
    """Highest non-NULL cycle per unit (not a row count) and the number of distinct readings."""
    return telemetry.groupBy(UNIT).agg(
        F.max(CYCLE).cast("int").alias("total_cycles"),
        F.countDistinct("id").alias("readings"),
    )


def _per_reading_predictions(predictions: DataFrame) -> DataFrame:
    """Count and probability sum of the predictions made from each reading id."""
    return (
        predictions.filter(F.col("telemetry_id").isNotNull())
        .groupBy("telemetry_id")
        .agg(F.count(F.lit(1)).alias("_n_pred"), F.sum("failure_probability").alias("_sum_p"))
    )


def _reading_rollup(telemetry: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per unit: cycles, readings, linked predictions and the relational view's joined-row count.

    Readings are deduplicated on id and predictions pre-aggregated on telemetry_id, so both sides
    of the join are hash-partitioned on the same key and the join adds no further exchange.
    """
    r = telemetry.select("id", UNIT, CYCLE).dropDuplicates(["id"])
    p = _per_reading_predictions(predictions)
    j = r.join(p, r["id"] == p["telemetry_id"], "left")
    return j.groupBy(UNIT).agg(
        F.max(CYCLE).cast("int").alias("total_cycles"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.coalesce(F.col("_n_pred"), F.lit(0))).cast("long").alias("predictions"),
        F.sum("_sum_p").alias("_sum_p"),
        F.sum(F.greatest(F.lit(1), F.coalesce(F.col("_n_pred"), F.lit(0)))).cast("long").alias("_joined_rows"),
    )


def unit_average_risk(telemetry: DataFrame, predictions: DataFrame) -> DataFrame:
    """Mean probability per unit over predictions linked to its readings, each once; NULL if none."""
    roll = _reading_rollup(telemetry, predictions)
    return roll.select(
        UNIT,
        F.try_divide(F.col("_sum_p"), F.col("predictions")).alias("avg_failure_probability"),
        F.col("predictions"),
    )


def latest_prediction(predictions: DataFrame) -> DataFrame:
    """Each unit's current prediction: latest timestamp, ties to the highest id.

    ``max_by`` over a (timestamp, id) struct is an ordinary aggregate, so it combines map-side
    and a unit with millions of predictions never lands whole in one task.
    """
    pick = F.max_by(
        F.struct("id", "telemetry_id", "failure_probability", "model_version", "timestamp"),
        F.struct("timestamp", "id"),
    )
    return predictions.groupBy(UNIT).agg(pick.alias("_p")).select(
        UNIT, "_p.id", "_p.telemetry_id", "_p.failure_probability", "_p.model_version", "_p.timestamp"
    )


def open_alert_counts(alerts: DataFrame, resolved: str = "resolved") -> DataFrame:
    """Unresolved and total alerts per unit that has any alert."""
    return alerts.groupBy(UNIT).agg(
        F.count_if(~F.col(resolved)).alias("open_alerts"),
        F.count(F.lit(1)).alias("total_alerts"),
    )


def machine_health_summary(telemetry: DataFrame, predictions: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per unit with telemetry: total cycles, mean and current risk, open alerts.

    ``open_alerts_count`` is the true count of unresolved alerts. ``open_alerts_joined_rows`` is
    the figure the relational view reports, whose join repeats each open alert once per joined
    reading-prediction row; it is computed by multiplication instead of by that join.
    The current probability comes from the prediction's own unit; the mean goes through
    telemetry_id, so a prediction without a reading can be current yet stay out of the mean.
    """
    roll = _reading_rollup(telemetry, predictions)
    current = latest_prediction(predictions).select(
        UNIT, F.col("failure_probability").alias("current_failure_probability")
    )
    opened = open_alert_counts(alerts).select(UNIT, F.col("open_alerts").alias("_open"))
    open_count = F.coalesce(F.col("_open"), F.lit(0)).cast("long")
    return (
        roll.join(current, UNIT, "left")
        .join(opened, UNIT, "left")
        .select(
            F.col(UNIT).cast("int").alias(UNIT),
            "total_cycles",
            F.try_divide(F.col("_sum_p"), F.col("predictions")).alias("avg_failure_probability"),
            "current_failure_probability",
            open_count.alias("open_alerts_count"),
            (open_count * F.col("_joined_rows")).cast("long").alias("open_alerts_joined_rows"),
        )
    )
