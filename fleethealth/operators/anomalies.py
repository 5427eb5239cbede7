"""Sensor values that are out of the ordinary for the conditions they were measured in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleethealth.operators.labels import remaining_useful_life
from fleethealth.schemas import CYCLE, FAILURE_HORIZON, UNIT
from fleethealth.session import work_root

SENSORS = range(1, 22)
POINT = ["_setting_1", "_setting_3"]
#: Operating points, of some 1 kB each, up to which the baseline is sent to every executor.
MOST_SENT = 20_000


def _finite(name: str) -> Column:
    value = F.col(name)
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def at_operating_point(rows: DataFrame) -> DataFrame:
    """Rows with their operating point, settings 1 and 3 rounded to whole numbers of any size; rows without one go."""
    points = [F.round(_finite(c)).alias(p) for c, p in zip(("op_setting_1", "op_setting_3"), POINT, strict=True)]
    return rows.select("*", *points).dropna(subset=POINT)


def with_baseline(rows: DataFrame, baseline: DataFrame) -> DataFrame:
    """Join rows at an operating point with what is known of the point.

    There are few points as a rule, far fewer than rows, and a shuffle by point would send most rows
    to a few tasks. So the baseline is worked out and counted first, and only one too large to send to
    every executor is joined by a shuffle, where adaptive execution splits hot points.
    """
    work_root(rows.sparkSession)
    baseline = baseline.checkpoint()
    return rows.join(F.broadcast(baseline) if baseline.count() <= MOST_SENT else baseline, POINT)


def healthy_baseline(history: DataFrame, horizon: int = FAILURE_HORIZON) -> DataFrame:
    """The baseline of rows with more than ``horizon`` cycles left."""
    return baseline_of(at_operating_point(remaining_useful_life(history).filter(F.col("rul") > horizon)))


def baseline_of(healthy: DataFrame) -> DataFrame:
    """Per operating point, an array with each sensor's mean, deviation and whether it varies.

    Repeated rows count each time. There are as many rows as operating points.
    """
    stats = []
    for k in SENSORS:
        v = _finite(f"sensor_{k}")
        stats.append(F.struct(F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"), (F.min(v) < F.max(v)).alias("varies"), F.min(v).alias("low")))
    return healthy.groupBy(*POINT).agg(F.array(*stats).alias("_baseline"))


def deviation(sensor: int) -> Column:
    """A sensor's deviations from its baseline; NULL without a value, or where it never varied."""
    base = F.element_at("_baseline", sensor)
    return F.when(base["varies"], (_finite(f"sensor_{sensor}") - base["mean"]) / base["std"])


def sensor_anomalies(telemetry: DataFrame, history: DataFrame, deviations: float = 3.0) -> DataFrame:
    """One row per reading and sensor whose value lies over ``deviations`` from its point's mean.

    Where a sensor never varied at a point, any other value counts, without a number of deviations.
    """
    joined = with_baseline(at_operating_point(telemetry), healthy_baseline(history))
    found = []
    for k in SENSORS:
        value, base = _finite(f"sensor_{k}"), F.element_at("_baseline", k)
        expected = F.when(base["varies"], base["mean"]).otherwise(base["low"])
        off = F.when(base["varies"], (value - expected) / base["std"])
        odd = F.when(base["varies"], F.abs(off) > deviations).otherwise(value != base["low"])
        found.append(F.when(odd, F.struct(F.lit(k).alias("sensor"), value.alias("value"), expected.alias("expected"), off.alias("deviations"))))
    rows = joined.select("id", UNIT, CYCLE, F.explode(F.array_compact(F.array(*found))).alias("a")).select("id", UNIT, CYCLE, "a.*")
    return rows.dropDuplicates(["id", "sensor"])
