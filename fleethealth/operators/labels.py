"""Remaining useful life and failure labels of run-to-failure and truncated histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.schemas import CYCLE, DATASET, FAILURE_HORIZON, UNIT

HISTORY_KEYS = (DATASET, UNIT)


def remaining_useful_life(history: DataFrame, keys: Sequence[str] = HISTORY_KEYS, out: str = "rul") -> DataFrame:
    """Add ``rul``: the unit's last cycle minus this row's cycle.

    Valid for units that ran to failure, whose last recorded cycle is the failure. The unit's
    maximum is a window aggregate over the unit, so the rows are shuffled once by unit and no join
    back is needed. History units are short (hundreds of cycles), so a unit fits one task.
    """
    w = Window.partitionBy(*keys)
    return history.withColumn(out, (F.max(CYCLE).over(w) - F.col(CYCLE)).cast("int"))


def failure_label(df: DataFrame, horizon: int = FAILURE_HORIZON, rul: str = "rul", out: str = "failure") -> DataFrame:
    """``failure = 1`` when the remaining life is within the horizon (inclusive), else 0."""
    return df.withColumn(out, (F.col(rul) <= F.lit(horizon)).cast("int"))


def rul_from_truth(history: DataFrame, truth: DataFrame, keys: Sequence[str] = HISTORY_KEYS) -> DataFrame:
    """Label histories that stop before failure: truth rul + the unit's last cycle - this cycle.

    ``truth`` holds one row per unit with the life left after its last recorded cycle; units
    without a truth row get NULL. The truth table is one row per unit and small next to the
    histories; the optimizer broadcasts it only when its measured size allows.
    """
    keys = list(keys)
    t = truth.select(*keys, F.col("rul").alias("_truth_rul"))
    last = remaining_useful_life(history, keys, out="_to_last")
    return (
        last.join(t, on=keys, how="left")
        .withColumn("rul", (F.col("_truth_rul") + F.col("_to_last")).cast("int"))
        .drop("_truth_rul", "_to_last")
    )
