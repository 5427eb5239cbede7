"""Per-unit reading histories for charts, and loading histories into the telemetry log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleethealth.functions import nan_to_null
from fleethealth.schemas import CHART_SENSORS, CYCLE, DATASET, HISTORY_COLUMNS, READING_VALUES, UNIT

# Units seeded into an empty log for a demonstration: dataset DS1 units 1, 2, 3 up to cycles 110, 100, 90.
DEMO_CUTOFFS = {("DS1", 1): 110, ("DS1", 2): 100, ("DS1", 3): 90}


def _latest_per_reading(predictions: DataFrame) -> DataFrame:
    """Newest prediction (timestamp, then id) per reading id, as one aggregate row per reading."""
    pick = F.max_by(F.col("failure_probability"), F.struct("timestamp", "id"))
    return (
        predictions.filter(F.col("telemetry_id").isNotNull())
        .groupBy("telemetry_id")
        .agg(pick.alias("failure_probability"))
    )


def unit_history(
    telemetry: DataFrame,
    predictions: DataFrame,
    last_n: int = 50,
    units: Sequence[int] | None = None,
    sensors: Sequence[str] = CHART_SENSORS,
) -> DataFrame:
    """Each unit's last ``last_n`` readings by (cycle, id), numbered 1 = oldest, with their risk.

    Replayed copies share a rank, so they are dropped after the cut. The top-n filter is planned as a ``WindowGroupLimit`` that also runs before
    the shuffle, so a unit with a very long history sends at most ``last_n`` rows per input split.
    """
    r = telemetry.filter(F.col(CYCLE).isNotNull())
    if units is not None:
        r = r.filter(F.col(UNIT).isin(list(units)))
    r = r.select("id", UNIT, CYCLE, *[nan_to_null(s).alias(s) for s in sensors])
    newest = Window.partitionBy(UNIT).orderBy(F.col(CYCLE).desc(), F.col("id").desc())
    recent = r.withColumn("_rn", F.dense_rank().over(newest)).filter(F.col("_rn") <= last_n).dropDuplicates(["id"])
    per_unit = Window.partitionBy(UNIT).orderBy(F.col(CYCLE), F.col("id"))
    recent = recent.withColumn("position", F.row_number().over(per_unit).cast("int"))
    p = _latest_per_reading(predictions)
    return recent.join(p, recent["id"] == p["telemetry_id"], "left").select(
        UNIT, "position", recent["id"], CYCLE, "failure_probability", *sensors
    )


def sensor_trends(telemetry: DataFrame, sensors: Sequence[str] = CHART_SENSORS) -> DataFrame:
    """Long-form series: one row per reading and charted sensor, NaN and NULL both NULL."""
    r = telemetry.filter(F.col(CYCLE).isNotNull()).select("id", UNIT, CYCLE, *sensors).dropDuplicates(["id"])
    long = r.unpivot(["id", UNIT, CYCLE], list(sensors), "sensor", "value")
    return long.select(UNIT, "sensor", CYCLE, "id", nan_to_null("value").alias("value"))


def _cutoff_table(spark: SparkSession, cutoffs: Mapping[tuple[str, int], int]) -> DataFrame:
    rows = [(str(d), int(u), int(c)) for (d, u), c in cutoffs.items()]
    return spark.createDataFrame(rows, f"{DATASET} string, {UNIT} int, _cutoff int")


def backfill_history(history: DataFrame, cutoffs: Mapping[tuple[str, int], int] = DEMO_CUTOFFS) -> DataFrame:
    """Chosen units' distinct history rows up to a cutoff cycle each, NaN as NULL.

    The cutoff map is a parameter table of a few chosen units, so it is broadcast; the history is
    never shuffled except to drop exact repeated lines among the chosen rows.
    """
    spark = history.sparkSession
    cut = F.broadcast(_cutoff_table(spark, cutoffs))
    chosen = history.join(cut, [DATASET, UNIT], "inner").filter(F.col(CYCLE) <= F.col("_cutoff"))
    cols = [c for c in HISTORY_COLUMNS if c != DATASET]
    return chosen.select(
        *[nan_to_null(c).alias(c) if c in READING_VALUES else F.col(c) for c in cols], DATASET
    ).distinct()


def ingest_next_cycles(source: DataFrame, log: DataFrame, n: int = 1) -> DataFrame:
    """Distinct source rows of each unit's next ``n`` cycles past its highest cycle in the log.

    A unit's mark is the highest non-NULL cycle it has in the log, 0 when it has none. The marks
    are one row per unit, aggregated map-side from the log before the join.
    """
    marks = log.groupBy(UNIT).agg(F.max(CYCLE).alias("_mark"))
    mark = F.coalesce(F.col("_mark"), F.lit(0))
    joined = source.join(marks, UNIT, "left").filter(
        (F.col(CYCLE) > mark) & (F.col(CYCLE) <= mark + F.lit(n))
    )
    cols = [c for c in HISTORY_COLUMNS if c in source.columns]
    return joined.select(
        *[nan_to_null(c).alias(c) if c in READING_VALUES else F.col(c) for c in cols]
    ).distinct()
