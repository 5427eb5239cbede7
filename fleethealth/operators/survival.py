"""How long machines last, estimated from finished and unfinished lives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.schemas import CYCLE, DATASET, UNIT


def survival_curve(history: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Share of machines still running after each cycle at which one failed, with its standard error.

    Past machines failed at their highest cycle. Live ones were still running at theirs: they count
    among those at risk up to there and never as failures. Machines are reduced to one row for each
    final cycle before these are put in order, so the ordered part is as long as the longest life,
    however many machines there are.
    """
    past = history.groupBy(DATASET, UNIT).agg(F.max(CYCLE).alias("cycle")).select("cycle", F.lit(1).alias("failed"))
    live = telemetry.groupBy(UNIT).agg(F.max(CYCLE).alias("cycle")).select("cycle", F.lit(0).alias("failed"))
    ends = past.unionByName(live).filter(F.col("cycle").isNotNull()).groupBy("cycle").agg(F.count("*").alias("ended"), F.sum("failed").alias("failures"))
    later = Window.orderBy("cycle").rowsBetween(0, Window.unboundedFollowing)
    at_risk = ends.withColumn("at_risk", F.sum("ended").over(later)).filter(F.col("failures") > 0)
    so_far = Window.orderBy("cycle").rowsBetween(Window.unboundedPreceding, 0)
    lasting = F.product(1 - F.col("failures") / F.col("at_risk")).over(so_far)
    variance = F.sum(F.try_divide("failures", F.col("at_risk") * (F.col("at_risk") - F.col("failures")))).over(so_far)
    curve = at_risk.select("cycle", "at_risk", "failures", lasting.alias("survival"), variance.alias("_variance"))
    return curve.select("cycle", "at_risk", "failures", "survival", F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("_variance")).alias("standard_error"))
