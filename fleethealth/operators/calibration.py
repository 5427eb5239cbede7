"""What a risk score is worth: how many readings with such a score really came before a failure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def risk_calibration(scored: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score", steps: int = 50) -> DataFrame:
    """The observed failure rate for each step of a score from 0 to 1, and the ``calibrated`` probability.

    Readings are counted by equal steps of the score first, so no more than ``steps`` rows per group
    are left. A higher score should never mean less risk: where the failure rate falls from one step to
    the next, neighbouring steps are pooled until it doesn't (isotonic regression, weighted by readings).
    The value of a step is the highest, over all steps up to it, of the lowest mean rate of a stretch
    that starts there and reaches the step or goes past it.

    Returns the columns ``by``, ``step`` from 1, its bounds ``lower`` and ``upper``, ``readings``,
    ``failures``, ``mean_score``, ``failure_rate`` and ``calibrated``. Steps without readings have no
    row. Readings without a score or label, or with a score outside 0 to 1, are left out.
    """
    by = list(by)
    step = F.least(F.floor(F.col(score) * steps).cast("int") + 1, F.lit(steps))
    counted = scored.filter(F.col(score).between(0, 1) & F.col(label).isNotNull()).groupBy(*by, step.alias("step")).agg(
        F.count("*").alias("readings"), F.count_if(F.col(label) == 1).alias("failures"), F.avg(score).alias("mean_score")
    )
    so_far = Window.partitionBy(*by).orderBy("step")
    summed = counted.withColumns({"readings_to": F.sum("readings").over(so_far), "failures_to": F.sum("failures").over(so_far)})
    curves = summed.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("step", *summed.columns[len(by) + 1 :]))).alias("curve"))

    def mean_rate(first: Column, last: Column) -> Column:
        a, z = F.get("curve", first), F.get("curve", last)
        return (z["failures_to"] - a["failures_to"] + a["failures"]) / (z["readings_to"] - a["readings_to"] + a["readings"])

    def pooled(at: Column) -> Column:
        onwards = F.sequence(at, F.size("curve") - 1)
        return F.array_max(F.transform(F.sequence(F.lit(0), at), lambda first: F.array_min(F.transform(onwards, lambda last: mean_rate(first, last)))))

    fitted = F.transform("curve", lambda s, at: F.struct(s.alias("s"), pooled(at).alias("calibrated")))
    rows = curves.filter(F.size("curve") > 0).select(*by, F.explode(fitted).alias("f")).select(*by, "f.s.*", "f.calibrated")
    return rows.select(
        *by, "step", ((F.col("step") - 1) / steps).alias("lower"), (F.col("step") / steps).alias("upper"),
        "readings", "failures", "mean_score", (F.col("failures") / F.col("readings")).alias("failure_rate"), "calibrated",
    )
