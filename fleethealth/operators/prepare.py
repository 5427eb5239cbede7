"""Training preparation: splitting units into training and validation, and feature scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleethealth.functions import nan_to_null
from fleethealth.operators.ranking import global_rank
from fleethealth.schemas import BASE_FEATURES, DATASET, UNIT

HISTORY_KEYS = (DATASET, UNIT)


def unit_hash(keys: Sequence[str], seed: int) -> Column:
    """A seeded md5 of the unit key; it depends only on the key, never on partitioning."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit(":"), F.col(k).cast("string")]
    return F.md5(F.concat(*parts))


def split_by_unit(df: DataFrame, validation: float = 0.2, seed: int = 42, keys: Sequence[str] = HISTORY_KEYS) -> DataFrame:
    """One row per distinct unit with side 'train' or 'validation'.

    Exactly ceil(validation x units) units are held out: those with the lowest seeded hash. The
    units are ranked by a distributed sort, so the unit list is never gathered in one task.
    """
    keys = list(keys)
    units = df.select(*keys).distinct().withColumn("_h", unit_hash(keys, seed))
    n = units.count()
    held = math.ceil(validation * n - 1e-9) if n else 0
    ranked = global_rank(units, [F.col("_h"), *[F.col(k) for k in keys]], rank_col="_r")
    side = F.when(F.col("_r") <= F.lit(held), F.lit("validation")).otherwise(F.lit("train"))
    return ranked.select(*keys, side.alias("side"))


def fit_standard_scaler(train: DataFrame, cols: Sequence[str] = BASE_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column over training rows; a zero deviation counts as 1.

    One aggregate over the training rows; the result is one small row (two numbers per column).
    NULL and NaN are ignored.
    """
    aggs = []
    for c in cols:
        v = nan_to_null(c)
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std"), (F.min(v) < F.max(v)).alias(f"{c}__varies")]
    row = train.agg(*aggs).first()
    stats = {}
    for c in cols:
        mean = row[f"{c}__mean"]
        # Sums merged over partitions leave a constant column a tiny deviation, so its range decides.
        stats[c] = (0.0 if mean is None else float(mean), float(row[f"{c}__std"]) if row[f"{c}__varies"] else 1.0)
    return stats


def scale_columns(df: DataFrame, stats: dict[str, tuple[float, float]], suffix: str = "") -> DataFrame:
    """Replace (or add with ``suffix``) each column by (value - mean) / deviation; NULL stays NULL."""
    out = df
    for c, (mean, std) in stats.items():
        out = out.withColumn(f"{c}{suffix}", (nan_to_null(c) - F.lit(mean)) / F.lit(std))
    return out


def scaled_name(col: str) -> str:
    return f"{col}__z"


def scaler_statement(stats: dict[str, tuple[float, float]]) -> str:
    """The scaler as a SQL statement for an ML ``SQLTransformer`` stage saved with the model.

    Input columns pass through unchanged; each scaled column is added under ``scaled_name``.
    """
    scaled = [
        f"(CASE WHEN isnan(`{c}`) THEN NULL ELSE `{c}` END - CAST('{mean!r}' AS DOUBLE))"
        f" / CAST('{std!r}' AS DOUBLE) AS `{scaled_name(c)}`"
        for c, (mean, std) in stats.items()
    ]
    return "SELECT *, " + ", ".join(scaled) + " FROM __THIS__"


def standard_scale(df: DataFrame, train_filter: Column, cols: Sequence[str] = BASE_FEATURES,
                   keys: Sequence[str] = (DATASET, UNIT, "time_in_cycles")) -> DataFrame:
    """Centre and scale ``cols`` with statistics from the rows matching ``train_filter`` only."""
    stats = fit_standard_scaler(df.filter(train_filter), cols)
    scaled = scale_columns(df, stats, suffix="_scaled")
    return scaled.select(*keys, *[f"{c}_scaled" for c in cols])
