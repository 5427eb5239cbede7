"""Input drift of a deployed model: how far the features it scores move from its training rows.

A model is fitted on scaled features, so a feature whose mean moves by several training
deviations, or whose spread shrinks or widens, pushes scores into a region the model never saw.
Both sides are summarised the way the scaler saved with the model summarises training rows: the
mean and the population deviation of each feature, NaN and NULL left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.functions import nan_to_null
from fleethealth.schemas import MODEL_FEATURES


def feature_moments(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, by: Sequence[str] = ()) -> DataFrame:
    """Values, mean and population deviation of each feature per group, one row per group and feature.

    One aggregate with map-side partial sums computes every feature's moments, so a large group
    costs no more than a small one; ``stack`` then turns the wide row into one row per feature,
    with ``position`` giving the feature's place in model order.
    """
    by = list(by)
    aggs = []
    for c in features:
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.when(F.min(v) < F.max(v), F.stddev_pop(v)).when(F.count(v) > 0, 0.0).alias(f"{c}__std")]
    wide = df.groupBy(*by).agg(*aggs)
    stack = ", ".join(f"{i}, '{c}', `{c}__n`, `{c}__mean`, `{c}__std`" for i, c in enumerate(features, start=1))
    return wide.selectExpr(
        *[f"`{b}`" for b in by],
        f"stack({len(features)}, {stack}) as (position, feature, `values`, mean, std)",
    ).withColumn("position", F.col("position").cast("int")).withColumn("values", F.col("values").cast("long"))


def feature_drift(scored: DataFrame, training: DataFrame, by: Sequence[str] = ("model_version", "day"),
                  features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per group and feature: the scored rows' mean and deviation against the training rows'.

    ``mean_shift`` is (mean - training mean) / training deviation, and ``spread_ratio`` is
    deviation / training deviation; both are NULL where the training deviation is 0 or unknown.
    The training side is reduced to one row per model feature before it is joined, so the
    broadcast table has as many rows as the model has features, whatever the data volume.
    """
    by = list(by)
    current = feature_moments(scored, features, by)
    reference = feature_moments(training, features).select(
        "feature", F.col("mean").alias("train_mean"), F.col("std").alias("train_std")
    )
    joined = current.join(F.broadcast(reference), "feature", "left")
    usable = F.col("train_std") > F.lit(0.0)
    return joined.select(
        *by,
        "position",
        "feature",
        "values",
        "mean",
        "std",
        "train_mean",
        "train_std",
        F.when(usable, (F.col("mean") - F.col("train_mean")) / F.col("train_std")).alias("mean_shift"),
        F.when(usable, F.col("std") / F.col("train_std")).alias("spread_ratio"),
    )


__all__ = ["feature_moments", "feature_drift"]
