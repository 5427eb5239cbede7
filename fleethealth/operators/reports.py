"""Fleet and model reports over the logs: daily volumes, drift, transitions and history summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.functions import risk_status
from fleethealth.operators.frames import trailing_frames
from fleethealth.operators.health import latest_prediction
from fleethealth.operators.ranking import global_rank
from fleethealth.schemas import (
    CRITICAL_THRESHOLD,
    CYCLE,
    DATASET,
    FAILURE_HORIZON,
    UNIT,
    WARNING_THRESHOLD,
)

DAY_MICROS = 86_400_000_000


def model_monitoring(predictions: DataFrame, warning: float = WARNING_THRESHOLD, critical: float = CRITICAL_THRESHOLD) -> DataFrame:
    """Volume, units, mean risk, positive rate and alert-level counts per exact model version."""
    p = F.col("failure_probability")
    return predictions.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.countDistinct(UNIT).alias("units"),
        F.avg(p).alias("mean_probability"),
        F.avg((F.col("predicted_label") == 1).cast("double")).alias("positive_rate"),
        F.count_if((p >= F.lit(warning)) & (p < F.lit(critical))).alias("warning_count"),
        F.count_if(p >= F.lit(critical)).alias("critical_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def model_version_daily_risk(predictions: DataFrame, critical: float = CRITICAL_THRESHOLD) -> DataFrame:
    """Daily prediction volume, mean risk and critical share per model version."""
    p = F.col("failure_probability")
    return predictions.groupBy(F.to_date("timestamp").alias("day"), "model_version").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(p).alias("mean_probability"),
        F.avg((p >= F.lit(critical)).cast("double")).alias("critical_share"),
    )


def daily_active_units(telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact distinct readings and a HyperLogLog++ estimate of distinct units.

    Readings and units are counted apart. In one aggregate, Spark would keep a sketch of the day's units
    for every single reading.
    """
    by_day = telemetry.groupBy(F.to_date("timestamp").alias("day"))
    readings = by_day.agg(F.countDistinct("id").alias("readings"))
    units = by_day.agg(F.approx_count_distinct(UNIT, rsd).alias("units"))
    both = readings.unionByName(units, allowMissingColumns=True)
    return both.groupBy("day").agg(F.max("readings").alias("readings"), F.max("units").alias("units"))


def unit_status_transitions(
    predictions: DataFrame,
    warning: float = WARNING_THRESHOLD,
    critical: float = CRITICAL_THRESHOLD,
    bucket_micros: int = DAY_MICROS,
) -> DataFrame:
    """Each unit's first prediction and every prediction whose status differs from the previous one.

    Predictions are ordered by (timestamp, id). The previous prediction comes from a two-row
    trailing frame cut into time buckets (a day by default), so a unit with a very long prediction
    history is spread over many tasks instead of sorted in one.
    """
    rows = predictions.select(
        "id", UNIT, "timestamp",
        F.unix_micros(F.col("timestamp").cast("timestamp")).alias("_t"),
        risk_status("failure_probability", warning, critical).alias("_status"),
    )
    framed = trailing_frames(
        rows,
        keys=[UNIT],
        order_col="_t",
        tie_col="id",
        aggregates={
            "_prev": lambda w: F.first("_status").over(w),
            "_n": lambda w: F.count(F.lit(1)).over(w),
        },
        size=2,
        bucket_cycles=bucket_micros,
        keep=["timestamp", "_status"],
    )
    prev = F.when(F.col("_n") == 2, F.col("_prev"))
    return framed.filter(prev.isNull() | (prev != F.col("_status"))).select(
        F.col("id").alias("prediction_id"), UNIT, "timestamp", prev.alias("from_status"), F.col("_status").alias("to_status")
    )


def top_riskiest_units(predictions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` units with the highest current probability, ties by unit number, ranked 1..k."""
    cur = latest_prediction(predictions).select(UNIT, F.col("failure_probability").alias("current_failure_probability"))
    ranked = global_rank(cur, [F.col("current_failure_probability").desc_nulls_last(), F.col(UNIT).asc()], limit=k)
    return ranked.select(
        "rank", UNIT, "current_failure_probability", risk_status("current_failure_probability").alias("status")
    )


def rul_truth_summary(truth: DataFrame, horizon: int = FAILURE_HORIZON) -> DataFrame:
    """Per dataset: test units, least, greatest and mean true remaining life, and units within the horizon."""
    return truth.groupBy(DATASET).agg(
        F.count(F.lit(1)).alias("units"),
        F.min("rul").cast("int").alias("min_rul"),
        F.max("rul").cast("int").alias("max_rul"),
        F.avg("rul").alias("mean_rul"),
        F.count_if(F.col("rul") <= F.lit(horizon)).alias("units_within_30"),
    )


def history_unit_lifetimes(history: DataFrame) -> DataFrame:
    """Per dataset: units, rows, and the least, greatest and mean life (last cycle) of its units."""
    per_unit = history.groupBy(DATASET, UNIT).agg(F.max(CYCLE).alias("_life"), F.count(F.lit(1)).alias("_rows"))
    return per_unit.groupBy(DATASET).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("_rows").cast("long").alias("rows"),
        F.min("_life").cast("int").alias("min_life"),
        F.max("_life").cast("int").alias("max_life"),
        F.avg("_life").alias("mean_life"),
    )


def daily_fleet_kpi_history(
    telemetry: DataFrame,
    predictions: DataFrame,
    alerts: DataFrame,
    resolutions: DataFrame,
    critical: float = CRITICAL_THRESHOLD,
) -> DataFrame:
    """Fleet health as it stood at the end of each UTC day, from the first to the last telemetry day.

    Each measure is turned into +1/-1 changes per day and summed over time:

    - units: a unit enters the fleet on the day of its first reading;
    - critical units: each unit's last prediction of a day sets its status until its next
      prediction day; it counts once the unit has a reading;
    - open alerts: an alert opens on its day and closes on the day of its earliest resolution
      (the stored flag has no time, so it is ignored).

    Per-unit work is one row per unit and day, so no unit is large. Only the per-day totals, one
    row per day of the span, are summed in order.
    """
    day = F.to_date("timestamp")
    first_day = telemetry.groupBy(UNIT).agg(F.min(day).alias("_first"))
    unit_deltas = first_day.groupBy(F.col("_first").alias("day")).agg(F.count(F.lit(1)).alias("_du"))

    daily = predictions.groupBy(UNIT, day.alias("_d")).agg(
        F.max_by(F.col("failure_probability"), F.struct("timestamp", "id")).alias("_p")
    )
    nxt = Window.partitionBy(UNIT).orderBy("_d")
    spans = (
        daily.withColumn("_next", F.lead("_d").over(nxt))
        .filter(F.col("_p") >= F.lit(critical))
        .join(first_day, UNIT, "inner")
        .withColumn("_from", F.greatest(F.col("_d"), F.col("_first")))
        .filter(F.col("_next").isNull() | (F.col("_next") > F.col("_from")))
    )
    crit_deltas = spans.select(F.col("_from").alias("day"), F.lit(1).alias("_dc")).unionByName(
        spans.filter(F.col("_next").isNotNull()).select(F.col("_next").alias("day"), F.lit(-1).alias("_dc"))
    ).groupBy("day").agg(F.sum("_dc").alias("_dc"))

    first_res = resolutions.groupBy("alert_id").agg(F.min("resolved_at").alias("_res"))
    a = alerts.select("id", day.alias("_open")).join(first_res, F.col("id") == F.col("alert_id"), "left").select(
        "_open", F.to_date("_res").alias("_close")
    )
    open_deltas = a.select(F.col("_open").alias("day"), F.lit(1).alias("_do")).unionByName(
        a.filter(F.col("_close").isNotNull()).select(
            F.greatest(F.col("_close"), F.col("_open")).alias("day"), F.lit(-1).alias("_do")
        )
    ).groupBy("day").agg(F.sum("_do").alias("_do"))

    # The calendar starts at the earliest change of any running total; each earliest day is a
    # scalar subquery over a table of one row per day.
    span = telemetry.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    start = F.least(
        unit_deltas.select(F.min("day")).scalar(),
        crit_deltas.select(F.min("day")).scalar(),
        open_deltas.select(F.min("day")).scalar(),
        F.col("_lo"),
    )
    calendar = span.select(
        F.explode(F.sequence(start, F.col("_hi"), F.expr("INTERVAL 1 DAY"))).alias("day"),
        "_lo",
    )
    totals = (
        calendar.join(unit_deltas, "day", "left")
        .join(crit_deltas, "day", "left")
        .join(open_deltas, "day", "left")
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = totals.select(
        "day",
        "_lo",
        F.sum(F.coalesce("_du", F.lit(0))).over(upto).cast("long").alias("units"),
        F.sum(F.coalesce("_dc", F.lit(0))).over(upto).cast("long").alias("critical_units"),
        F.sum(F.coalesce("_do", F.lit(0))).over(upto).cast("long").alias("open_alerts"),
    ).filter(F.col("day") >= F.col("_lo"))
    hi = F.when(F.col("units") == 0, F.lit(100.0)).otherwise(
        (F.col("units") - F.col("critical_units")).cast("double") / F.col("units").cast("double") * 100.0
    )
    return running.select("day", "units", "critical_units", hi.alias("health_index"), "open_alerts")


def model_version_comparison(predictions: DataFrame) -> DataFrame:
    """Pairs of model versions over the readings both scored, each with its newest prediction.

    Both sides of the self-join are the same exchange by reading, and a reading meets only the few
    versions that scored it.
    """
    newest = (
        predictions.filter(F.col("telemetry_id").isNotNull())
        .groupBy("telemetry_id", "model_version")
        .agg(F.max_by(F.struct("failure_probability", "predicted_label"), F.struct("timestamp", "id")).alias("p"))
    )
    a = newest.select("telemetry_id", F.col("model_version").alias("version_a"), F.col("p").alias("a"))
    b = newest.select("telemetry_id", F.col("model_version").alias("version_b"), F.col("p").alias("b"))
    pa, pb = F.col("a.failure_probability"), F.col("b.failure_probability")
    return (
        a.join(b, "telemetry_id").filter(F.col("version_a") < F.col("version_b"))
        .groupBy("version_a", "version_b")
        .agg(
            F.count(F.lit(1)).alias("readings"), F.avg(pa).alias("mean_a"), F.avg(pb).alias("mean_b"),
            F.avg(F.abs(pa - pb)).alias("mean_absolute_difference"),
            F.count_if(F.col("a.predicted_label") != F.col("b.predicted_label")).alias("label_changes"),
            F.count_if(risk_status(pa) != risk_status(pb)).alias("level_changes"),
        )
    )
