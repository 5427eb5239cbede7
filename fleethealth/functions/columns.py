"""Scalar column expressions: thresholds, fallback score, NaN handling, text clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleethealth.schemas import (
    CRITICAL,
    CRITICAL_THRESHOLD,
    LABEL_THRESHOLD,
    NOMINAL_LIFE,
    NORMAL,
    WARNING,
    WARNING_THRESHOLD,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; Spark would otherwise carry NaN through means and compare it as the largest value."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def risk_status(p, warning: float = WARNING_THRESHOLD, critical: float = CRITICAL_THRESHOLD) -> Column:
    """CRITICAL at or above ``critical``, else WARNING at or above ``warning``, else NORMAL (NULL too)."""
    p = _col(p)
    return (
        F.when(p >= F.lit(critical), F.lit(CRITICAL))
        .when(p >= F.lit(warning), F.lit(WARNING))
        .otherwise(F.lit(NORMAL))
    )


def severity_or_null(p, warning: float = WARNING_THRESHOLD, critical: float = CRITICAL_THRESHOLD) -> Column:
    """Alert severity of a probability, NULL below the warning level."""
    p = _col(p)
    return F.when(p >= F.lit(critical), F.lit(CRITICAL)).when(p >= F.lit(warning), F.lit(WARNING))


def alert_message(severity, unit) -> Column:
    """'<severity> risk on unit <n>' with the unit in plain decimal."""
    return F.concat(_col(severity), F.lit(" risk on unit "), _col(unit).cast("string"))


def fallback_probability(cycle, nominal_life: float = NOMINAL_LIFE) -> Column:
    """Risk from cycle count alone: min(1, cycle / nominal_life)."""
    return F.least(F.lit(1.0), _col(cycle).cast("double") / F.lit(float(nominal_life)))


def predicted_label(p, threshold: float = LABEL_THRESHOLD) -> Column:
    """1 when the probability is above the threshold, else 0."""
    return (_col(p) > F.lit(threshold)).cast("int")


def normalise_severity(c) -> Column:
    """Trim white space and upper-case, so ' critical ' and 'CRITICAL' agree."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def safe_ratio(num, den) -> Column:
    """num / den as a double, 0 when the denominator is 0 or NULL."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))
