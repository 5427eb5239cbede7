"""Model features: the fifteen base columns and the rolling mean and deviation of twelve sensors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.functions import nan_to_null
from fleethealth.operators.frames import DEFAULT_BUCKET_CYCLES, rolling_mean, rolling_std, trailing_frames
from fleethealth.schemas import (
    CYCLE,
    MODEL_FEATURES,
    MODEL_SENSORS,
    ROLL_SIZE,
    UNIT,
    roll_mean_name,
    roll_std_name,
)
from fleethealth.session import work_root

TELEMETRY_KEYS = (UNIT,)


def select_features(df: DataFrame, keys: Sequence[str] = ("id", UNIT), sensors: Sequence[str] = MODEL_SENSORS) -> DataFrame:
    """Keep the keys and the base features (cycle, settings 1 and 2, the given sensors), NaN as NULL."""
    values = [CYCLE, "op_setting_1", "op_setting_2", *sensors]
    cols = [F.col(k) for k in keys if k != CYCLE]
    cols += [F.col(CYCLE)] + [nan_to_null(c).alias(c) for c in values[1:]]
    return df.select(*cols)


def rolling_features(
    readings: DataFrame,
    keys: Sequence[str] = TELEMETRY_KEYS,
    tie_col: str = "id",
    sensors: Sequence[str] = MODEL_SENSORS,
    size: int = ROLL_SIZE,
    means: bool = True,
    stds: bool = True,
    keep: Sequence[str] = (),
    dedup: bool = False,
    bucket_cycles: int = DEFAULT_BUCKET_CYCLES,
) -> DataFrame:
    """Rolling mean and sample deviation of each sensor over the unit's last ``size`` readings.

    Readings are ordered by (cycle, ``tie_col``); NaN counts as NULL and readings without a cycle
    are left out. Output columns come in model order: for each sensor its mean, then its deviation.
    """
    rows = readings.filter(F.col(CYCLE).isNotNull()).select(
        *[F.col(k) for k in dict.fromkeys([*keys, CYCLE, tie_col, *keep])],
        *[nan_to_null(s).alias(s) for s in sensors if s not in keep],
    )
    aggs = {}
    for s in sensors:
        if means:
            aggs[roll_mean_name(s, size)] = rolling_mean(s)
        if stds:
            aggs[roll_std_name(s, size)] = rolling_std(s)
    framed = trailing_frames(
        rows, keys, CYCLE, tie_col, aggs, size, bucket_cycles=bucket_cycles, keep=keep, dedup=dedup
    )
    lead = [tie_col] if tie_col not in keys else []
    return framed.select(*lead, *keys, CYCLE, *[c for c in keep if c not in (*keys, CYCLE, tie_col)], *aggs)


def feature_matrix(
    readings: DataFrame,
    keys: Sequence[str] = TELEMETRY_KEYS,
    tie_col: str = "id",
    sensors: Sequence[str] = MODEL_SENSORS,
    size: int = ROLL_SIZE,
    extra: Sequence[str] = (),
    dedup: bool = False,
    bucket_cycles: int = DEFAULT_BUCKET_CYCLES,
) -> DataFrame:
    """The model features of every reading in a fixed order: base features, then rolling columns.

    Columns: ``tie_col`` (when it is not a key), the keys, the fifteen base features, and for each
    sensor its rolling mean and deviation, followed by ``extra`` columns carried through. All 24
    rolling columns come from one windowed pass over one exchange.
    """
    base = [c for c in [CYCLE, "op_setting_1", "op_setting_2", *sensors]]
    keep = [c for c in dict.fromkeys([*base, *extra]) if c not in (*keys, CYCLE, tie_col)]
    rows = readings.filter(F.col(CYCLE).isNotNull()).select(
        *[F.col(k) for k in dict.fromkeys([*keys, CYCLE, tie_col])],
        *[nan_to_null(c).alias(c) if c in base else F.col(c) for c in keep],
    )
    aggs = {}
    for s in sensors:
        aggs[roll_mean_name(s, size)] = rolling_mean(s)
        aggs[roll_std_name(s, size)] = rolling_std(s)
    framed = trailing_frames(
        rows, keys, CYCLE, tie_col, aggs, size, bucket_cycles=bucket_cycles, keep=keep, dedup=dedup
    )
    lead = [tie_col] if tie_col not in keys else []
    rolling = [n for s in sensors for n in (roll_mean_name(s, size), roll_std_name(s, size))]
    tail = [c for c in extra if c not in base]
    return framed.select(*lead, *keys, *base, *rolling, *tail)


def latest_features(
    readings: DataFrame, keys: Sequence[str] = TELEMETRY_KEYS, tie_col: str = "id", size: int = ROLL_SIZE
) -> DataFrame:
    """The model features of each unit's reading with the highest cycle and ``tie_col``; only the last few readings are framed.

    Rows sharing a ``tie_col`` value must be exact copies. The last readings are checkpointed, because
    framing reads its input several times.
    """
    work_root(readings.sparkSession)
    newest = Window.partitionBy(*keys).orderBy(F.col(CYCLE).desc(), F.col(tie_col).desc())
    values = [c for c in MODEL_FEATURES if c in readings.columns and c not in (*keys, tie_col)]
    rows = readings.filter(F.col(CYCLE).isNotNull()).select(*keys, tie_col, *values)
    last = rows.withColumn("_rank", F.dense_rank().over(newest)).filter(F.col("_rank") <= size).drop("_rank").checkpoint()
    features = feature_matrix(last, keys=keys, tie_col=tie_col, size=size, dedup=True)
    return features.groupBy(*keys).agg(F.max_by(F.struct(tie_col, *MODEL_FEATURES), F.struct(CYCLE, tie_col)).alias("_f")).select(*keys, "_f.*")


def completed_later(readings: DataFrame, size: int = ROLL_SIZE) -> DataFrame:
    """Readings whose rolling frame was incomplete when they were logged.

    A member of the frame is missing if it was logged after the reading itself. Returns the reading's
    keys, how many were missing and when the last of them came.
    """
    logged = F.struct("timestamp", "id")
    framed = trailing_frames(
        readings.filter(F.col(CYCLE).isNotNull()).select(UNIT, CYCLE, "id", "timestamp"), [UNIT], CYCLE, "id",
        {"_frame": lambda w: F.collect_list(logged).over(w)}, size, keep=["timestamp"], dedup=True,
    )
    missing = F.size(F.filter("_frame", lambda m: m > logged))
    return framed.select("id", UNIT, CYCLE, missing.cast("long").alias("missing_readings"), F.array_max("_frame")["timestamp"].alias("complete_at")).filter(
        F.col("missing_readings") > 0
    )


def reached_by(new: DataFrame, earlier: DataFrame, size: int = ROLL_SIZE) -> DataFrame:
    """The readings of ``earlier`` that the rolling frames of ``new`` readings can reach.

    These are, per unit, all from the lowest new cycle on and the ``size - 1`` before it, so features
    of a day's readings don't take a pass over the whole log.
    """
    first = new.groupBy(UNIT).agg(F.min(CYCLE).alias("_first")).filter(F.col("_first").isNotNull())
    rows = earlier.filter(F.col(CYCLE).isNotNull()).join(first, UNIT)
    newest = Window.partitionBy(UNIT).orderBy(F.col(CYCLE).desc(), F.col("id").desc())
    before = rows.filter(F.col(CYCLE) < F.col("_first")).withColumn("_rank", F.dense_rank().over(newest)).filter(F.col("_rank") < size)
    return rows.filter(F.col(CYCLE) >= F.col("_first")).unionByName(before.drop("_rank")).select(*earlier.columns)
