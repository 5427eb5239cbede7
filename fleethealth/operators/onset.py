"""When a sensor began to leave its healthy level, long before single values look unusual.

Two sums per sensor gather how far readings lie above and below the healthy mean, less an allowance, and
never fall under zero. A sum that passes a limit shows a drift, which began when it last left zero.

Such a sum is the running total less the lowest total so far. So a long history can be cut into buckets
of cycles: each gives its total and its lowest running total, these merge in order into the value with
which every bucket starts, and then all buckets are searched side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.operators.anomalies import at_operating_point, baseline_of, deviation, with_baseline
from fleethealth.operators.frames import DEFAULT_BUCKET_CYCLES
from fleethealth.schemas import CYCLE, MODEL_SENSORS, UNIT

BUCKET = "_bucket"
UP, DOWN = "up", "down"
# Readings that one call goes through.
_ROWS_AT_ONCE = 200_000
_TOTALS = f"{UNIT} int, {BUCKET} long, sensor int, direction string, total double, low double"
_SEARCHED = f"{UNIT} int, {BUCKET} long, sensor int, direction string, opened int, detected_cycle int, detected_id long, last_opened int"


def _stretches(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Readings in order, and where each unit's bucket starts and how many it has, the longest first."""
    rows = rows.drop_duplicates([UNIT, BUCKET, "id"]).sort_values([UNIT, BUCKET, CYCLE, "id"], ignore_index=True)
    first = np.flatnonzero(~rows.duplicated([UNIT, BUCKET]).to_numpy())
    length = np.diff(np.append(first, len(rows)))
    longest = np.argsort(-length, kind="stable")
    return rows, first[longest], length[longest]


def _steps(values: np.ndarray, first: np.ndarray, length: np.ndarray, allowance: float):
    """Reading by reading, for all stretches that are long enough: the rows, and what each adds up and down.

    Values that are missing add NaN.
    """
    for k in range(length[0] if len(length) else 0):
        at = first[: np.searchsorted(-length, -k)] + k
        yield at, np.hstack([values[at], -values[at]]) - allowance


def drift_onset(telemetry: DataFrame, history: DataFrame, healthy_cycles: int = 50, allowance: float = 0.5, limit: float = 8.0,
                sensors: Sequence[str] = MODEL_SENSORS, bucket_cycles: int = DEFAULT_BUCKET_CYCLES) -> DataFrame:
    """One row per unit and sensor that drifts: direction, the cycle of onset and that of detection.

    The healthy level is taken per operating point from the first ``healthy_cycles`` of past machines.
    ``allowance`` and ``limit`` are in its standard deviations. Values without a level are skipped, and
    so are sensors that never varied there.
    """
    numbers = [int(s.removeprefix("sensor_")) for s in sensors]
    values = [f"z{k}" for k in numbers]
    sums = pd.DataFrame([(k, d) for d in (UP, DOWN) for k in numbers], columns=["sensor", "direction"])
    baseline = baseline_of(at_operating_point(history.filter(F.col(CYCLE) <= healthy_cycles)))
    placed = with_baseline(at_operating_point(telemetry.filter(F.col(CYCLE).isNotNull())), baseline)
    rows = placed.select(UNIT, F.floor(F.col(CYCLE) / bucket_cycles).alias(BUCKET), CYCLE, "id", *[deviation(k).alias(z) for k, z in zip(numbers, values, strict=True)])
    # Many units share a task's call, which goes through them side by side.
    share = F.pmod(F.xxhash64(UNIT, BUCKET), F.lit(1 + telemetry.count() // _ROWS_AT_ONCE))

    def listed(group: pd.DataFrame, first: np.ndarray, **found: np.ndarray) -> pd.DataFrame:
        """A row for each stretch and sum."""
        keys = group.loc[np.repeat(first, len(sums)), [UNIT, BUCKET]].reset_index(drop=True).astype("Int64")
        return pd.concat([keys, pd.concat([sums] * len(first), ignore_index=True)], axis=1).assign(**{name: x.ravel() for name, x in found.items()})

    def totals(group: pd.DataFrame) -> pd.DataFrame:
        group, first, length = _stretches(group)
        total, low = np.zeros((len(first), len(sums))), np.full((len(first), len(sums)), np.inf)
        for at, step in _steps(group[values].to_numpy(float), first, length, allowance):
            n, counts = len(at), ~np.isnan(step)
            total[:n] += np.where(counts, step, 0.0)
            low[:n] = np.where(counts, np.minimum(low[:n], total[:n]), low[:n])
        return listed(group, first, total=total, low=low).query("low < inf")

    def search(group: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        group, first, length = _stretches(group)
        value = np.zeros((len(first), len(sums)))
        stretch = pd.MultiIndex.from_frame(group.loc[first, [UNIT, BUCKET]]).get_indexer(pd.MultiIndex.from_frame(starts[[UNIT, BUCKET]]))
        value[stretch, pd.MultiIndex.from_frame(sums).get_indexer(pd.MultiIndex.from_frame(starts[["sensor", "direction"]]))] = starts["start"]
        total, low = np.zeros_like(value), -value
        last, opened, detected = (np.full(value.shape, -1) for _ in range(3))
        for at, step in _steps(group[values].to_numpy(float), first, length, allowance):
            n, counts = len(at), ~np.isnan(step)
            # A reading opens a run if the sum was zero before it.
            last[:n] = np.where(counts & (value[:n] <= 0), at[:, None], last[:n])
            total[:n] += np.where(counts, step, 0.0)
            low[:n] = np.where(counts, np.minimum(low[:n], total[:n]), low[:n])
            value[:n] = np.where(counts, total[:n] - low[:n], value[:n])
            new = counts & (value[:n] > limit) & (detected[:n] < 0)
            opened[:n], detected[:n] = np.where(new, last[:n], opened[:n]), np.where(new, at[:, None], detected[:n])

        out = listed(group, first)
        for name, source, row in (("opened", CYCLE, opened), ("detected_cycle", CYCLE, detected), ("detected_id", "id", detected), ("last_opened", CYCLE, last)):
            out[name] = group[source].astype("Int64").reindex(row.ravel()).to_numpy()
        return out

    parts = rows.groupBy(share).applyInPandas(totals, _TOTALS)
    before = Window.partitionBy(UNIT, "sensor", "direction").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summed = parts.withColumn("total_before", F.coalesce(F.sum("total").over(before), F.lit(0.0)))
    lowest = F.least(F.lit(0.0), F.min(F.col("total_before") + F.col("low")).over(before))
    starts = summed.select(UNIT, BUCKET, "sensor", "direction", (F.col("total_before") - lowest).alias("start"))
    searched = rows.groupBy(share).cogroup(starts.groupBy(share)).applyInPandas(search, _SEARCHED)

    # A run that was open when a bucket began was opened in the last earlier bucket that opened one.
    onset = F.coalesce("opened", F.last("last_opened", ignorenulls=True).over(before)).alias("onset_cycle")
    found = searched.select(UNIT, "sensor", "direction", onset, "detected_cycle", "detected_id").filter(F.col("detected_cycle").isNotNull())
    first = found.groupBy(UNIT, "sensor").agg(F.min(F.struct("detected_cycle", "detected_id", "direction", "onset_cycle")).alias("f"))
    return first.select(UNIT, "sensor", "f.direction", "f.onset_cycle", "f.detected_cycle")
