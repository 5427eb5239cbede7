"""What was last known at a given moment: as-of joins per unit, cut into spans of time.

One unit can hold a large share of all readings, so events and facts meet per unit and span, in one
window over both in time order. What came before a span is one row: the last fact of any earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.functions import nan_to_null
from fleethealth.schemas import CYCLE, UNIT

SPAN = "_span"


def latest_before(events: DataFrame, facts: DataFrame, name: str, span_hours: float = 24.0) -> DataFrame:
    """Add to each event its unit's last fact at or before it, as a struct called ``name``.

    Both tables have the unit and ``timestamp``, facts an ``id`` too; of facts with one timestamp the
    highest id counts. Events without an earlier fact get NULL. Facts after an event never matter.
    """
    span = F.floor(F.unix_micros(F.col("timestamp").cast("timestamp")) / F.lit(round(span_hours * 3_600_000_000)))
    rest = [c for c in facts.columns if c not in (UNIT, "timestamp", "id")]
    known = facts.select(UNIT, "timestamp", span.alias(SPAN), F.struct("timestamp", "id", *rest).alias(name))
    asked = events.select(UNIT, "timestamp", span.alias(SPAN), F.struct(*events.columns).alias("_event"))

    # The struct sorts by time and id, so the last fact is also the greatest.
    ends = known.select(UNIT, SPAN, name).unionByName(asked.select(UNIT, SPAN), allowMissingColumns=True).groupBy(UNIT, SPAN).agg(F.max(name).alias("_last"))
    earlier = Window.partitionBy(UNIT).orderBy(SPAN).rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(UNIT, SPAN, F.max("_last").over(earlier).alias("_before"))

    so_far = Window.partitionBy(UNIT, SPAN).orderBy("timestamp", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = known.unionByName(asked, allowMissingColumns=True).withColumn("_within", F.max(name).over(so_far)).filter(F.col("_event").isNotNull())
    return met.join(before, [UNIT, SPAN]).select("_event.*", F.coalesce("_within", "_before").alias(name))


def _seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / 1_000_000


def machine_state_at(alerts: DataFrame, telemetry: DataFrame, predictions: DataFrame, sensors: tuple[str, ...]) -> DataFrame:
    """One row per alert with its unit's last reading and last failure probability up to that moment."""
    readings = telemetry.select("id", UNIT, "timestamp", CYCLE, *[nan_to_null(s).alias(s) for s in sensors])
    read = latest_before(alerts.select(F.col("id").alias("alert_id"), UNIT, "timestamp"), readings, "reading")
    scored = latest_before(read, predictions.select("id", UNIT, "timestamp", "failure_probability"), "prediction")
    return scored.select(
        "alert_id", UNIT, F.col("timestamp").alias("raised_at"), F.col("reading.id").alias("reading_id"), f"reading.{CYCLE}",
        _seconds(F.col("timestamp"), F.col("reading.timestamp")).alias("reading_age_seconds"), *[f"reading.{s}" for s in sensors], "prediction.failure_probability",
    )
