"""Fleet measures over the health summary, as the reliability dashboard defines them.

The measures are kept as defined there, not as textbook reliability figures: a "failure" in
MTBF is a unit whose current risk is critical, and availability is not capped, so OEE can pass
100. Each function takes ``by`` to evaluate the measure per group instead of over the fleet.
All measures share one aggregation pass over the summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleethealth.functions import risk_status
from fleethealth.schemas import (
    CRITICAL,
    CRITICAL_THRESHOLD,
    NORMAL,
    PERFORMANCE,
    QUALITY,
    SCHEDULED_CYCLES,
    UNIT,
    WARNING,
    WARNING_THRESHOLD,
)

CURRENT = "current_failure_probability"


def _units() -> Column:
    return F.countDistinct(UNIT)


def _critical_units(critical: float) -> Column:
    return F.countDistinct(F.when(F.col(CURRENT) >= F.lit(critical), F.col(UNIT)))


def health_index_expr(critical: float = CRITICAL_THRESHOLD) -> Column:
    units, crit = _units(), _critical_units(critical)
    return F.when(units == 0, F.lit(100.0)).otherwise((units - crit).cast("double") / units.cast("double") * 100.0)


def mtbf_expr(critical: float = CRITICAL_THRESHOLD) -> Column:
    total = F.sum(F.col("total_cycles")).cast("double")
    crit = F.count_if(F.col(CURRENT) >= F.lit(critical))
    return F.when(F.count(F.lit(1)) == 0, F.lit(None).cast("double")).otherwise(
        total / F.greatest(crit, F.lit(1)).cast("double")
    )


def availability_expr(scheduled: float = SCHEDULED_CYCLES) -> Column:
    mean = F.avg(F.col("total_cycles").cast("double"))
    if scheduled == 0:
        return F.when(F.count(F.lit(1)) == 0, F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return mean / F.lit(float(scheduled))


def oee_expr(scheduled: float = SCHEDULED_CYCLES, performance: float = PERFORMANCE, quality: float = QUALITY) -> Column:
    return availability_expr(scheduled) * F.lit(performance) * F.lit(quality) * F.lit(100.0)


def _agg(summary: DataFrame, by: Sequence[str], **named: Column) -> DataFrame:
    cols = [c.alias(n) for n, c in named.items()]
    return summary.groupBy(*by).agg(*cols) if by else summary.agg(*cols)


def system_health_index(summary: DataFrame, by: Sequence[str] = (), critical: float = CRITICAL_THRESHOLD) -> DataFrame:
    """(units - critical units) / units x 100 over distinct units; 100 for an empty fleet."""
    return _agg(summary, by, health_index=health_index_expr(critical))


def mtbf(summary: DataFrame, by: Sequence[str] = (), critical: float = CRITICAL_THRESHOLD) -> DataFrame:
    """Sum of total cycles over the number of critical units, or the plain sum when none is critical."""
    return _agg(summary, by, mtbf=mtbf_expr(critical))


def availability_rate(summary: DataFrame, scheduled: float = SCHEDULED_CYCLES, by: Sequence[str] = ()) -> DataFrame:
    """Mean total cycles divided by the scheduled cycles; 0 when nothing is scheduled."""
    return _agg(summary, by, availability=availability_expr(scheduled))


def oee(
    summary: DataFrame,
    performance: float = PERFORMANCE,
    quality: float = QUALITY,
    scheduled: float = SCHEDULED_CYCLES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Availability x performance x quality x 100."""
    return _agg(summary, by, oee=oee_expr(scheduled, performance, quality))


def fleet_stats(
    summary: DataFrame,
    by: Sequence[str] = (),
    warning: float = WARNING_THRESHOLD,
    critical: float = CRITICAL_THRESHOLD,
    scheduled: float = SCHEDULED_CYCLES,
    performance: float = PERFORMANCE,
    quality: float = QUALITY,
) -> DataFrame:
    """Fleet overview: units per risk status, open alerts and the four measures, in one pass."""
    status = risk_status(F.col(CURRENT), warning, critical)
    return _agg(
        summary,
        by,
        units=F.count(F.lit(1)),
        normal_units=F.count_if(status == F.lit(NORMAL)),
        warning_units=F.count_if(status == F.lit(WARNING)),
        critical_units=F.count_if(status == F.lit(CRITICAL)),
        open_alerts=F.coalesce(F.sum("open_alerts_count"), F.lit(0)).cast("long"),
        health_index=health_index_expr(critical),
        mtbf=mtbf_expr(critical),
        availability=availability_expr(scheduled),
        oee=oee_expr(scheduled, performance, quality),
    )
