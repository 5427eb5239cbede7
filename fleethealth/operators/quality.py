"""Data quality of the logs: schema violations, re-sent and late readings, clean copies, deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.functions import nan_to_null
from fleethealth.schemas import (
    ALERT_COLUMNS,
    CYCLE,
    MODEL_VERSION_MAX_LEN,
    PREDICTION_COLUMNS,
    READING_VALUES,
    SEVERITY_MAX_LEN,
    TELEMETRY_COLUMNS,
    UNIT,
)

# Columns each log requires (NOT NULL in the relational schema).
REQUIRED = {
    "telemetry_logs": ["id", "timestamp", UNIT, CYCLE],
    "prediction_logs": [c for c in PREDICTION_COLUMNS if c != "telemetry_id"],
    "alerts": list(ALERT_COLUMNS),
}
# Text columns with a length limit.
MAX_LENGTH = {
    "prediction_logs": {"model_version": MODEL_VERSION_MAX_LEN},
    "alerts": {"severity": SEVERITY_MAX_LEN},
}


def validate_rows(df: DataFrame, table: str, parent_ids: DataFrame | None = None) -> DataFrame:
    """Rows of ``table`` that break its schema, with the sorted list of violation codes.

    Codes: ``not_null:<col>``, ``length:<col>`` (Unicode characters, untrimmed), ``primary_key``
    (an id that occurs more than once; every copy is listed) and ``foreign_key:telemetry_id``
    (a non-NULL reference to no reading of ``parent_ids``). Repeated ids are found with an
    aggregate on id and a join, both exchanged on id, so no id group is large.
    """
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED[table]]
    checks += [
        F.when(F.char_length(F.col(c)) > F.lit(n), F.lit(f"length:{c}")) for c, n in MAX_LENGTH.get(table, {}).items()
    ]
    row = df
    repeated = df.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_copies")).filter(
        F.col("_copies") > 1
    )
    row = row.join(repeated, "id", "left")
    checks.append(F.when(F.col("_copies").isNotNull(), F.lit("primary_key")))
    if parent_ids is not None and "telemetry_id" in df.columns:
        parents = parent_ids.select(F.col("id").alias("_parent")).distinct()
        # Rows without a reference need no look-up; a random negative key spreads them over tasks.
        spread = F.coalesce(F.col("telemetry_id"), -1 - F.abs(F.xxhash64("id")) % 1_000_000)
        row = row.join(parents, spread == parents["_parent"], "left")
        checks.append(
            F.when(F.col("telemetry_id").isNotNull() & F.col("_parent").isNull(), F.lit("foreign_key:telemetry_id"))
        )
    violations = F.array_sort(F.array_compact(F.array(*checks)))
    return (
        row.select(F.lit(table).alias("table"), F.col("id"), violations.alias("violations"))
        .filter(F.size("violations") > 0)
    )


def telemetry_dedup(telemetry: DataFrame) -> DataFrame:
    """A clean log: one row per reading id, one reading per (unit, cycle) keeping the lowest id.

    The lowest id per (unit, cycle) is a hash aggregate over three columns; whole rows are exchanged
    once, by id, for picking those ids and dropping copies. NaN becomes NULL.
    """
    cols = TELEMETRY_COLUMNS
    with_cycle = telemetry.filter(F.col(CYCLE).isNotNull()).select(*cols)
    lowest = with_cycle.groupBy(UNIT, CYCLE).agg(F.min("id").alias("id")).select("id")
    kept = with_cycle.join(lowest, "id", "left_semi").dropDuplicates(["id"])
    return kept.select(*[nan_to_null(c).alias(c) if c in READING_VALUES else F.col(c) for c in cols])


def duplicate_reading_report(telemetry: DataFrame) -> DataFrame:
    """(unit, cycle) pairs logged under two or more distinct ids, with the ascending ids."""
    return (
        telemetry.filter(F.col(CYCLE).isNotNull())
        .groupBy(UNIT, CYCLE)
        .agg(F.array_sort(F.collect_set("id")).alias("ids"))
        .withColumn("readings", F.size("ids").cast("long"))
        .filter(F.col("readings") >= 2)
        .select(UNIT, CYCLE, "readings", "ids")
    )


def late_reading_report(telemetry: DataFrame, bucket_cycles: int = 4096) -> DataFrame:
    """Readings logged after a higher cycle of the same unit, with the delay in seconds.

    A reading is late when a higher-cycle reading of its unit has an earlier timestamp; the delay
    is its timestamp minus the earliest timestamp among the unit's higher-cycle readings.

    That earliest time is a suffix minimum over cycles. Computing it in one window per unit would
    put a whole unit in one task, so cycles are cut into buckets: per (unit, bucket) the earliest
    time is aggregated (a small table), suffix minima over later buckets come from a window over
    that table, and within a bucket a range window over (unit, bucket) finishes the job.
    """
    r = (
        telemetry.filter(F.col(CYCLE).isNotNull())
        .select("id", UNIT, CYCLE, "timestamp")
        .dropDuplicates(["id"])
        .withColumn("_b", F.floor(F.col(CYCLE) / F.lit(bucket_cycles)).cast("long"))
    )
    per_bucket = r.groupBy(UNIT, "_b").agg(F.min("timestamp").alias("_bmin"))
    later = Window.partitionBy(UNIT).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    suffix = per_bucket.select(UNIT, "_b", F.min("_bmin").over(later).alias("_later_buckets"))
    within = (
        Window.partitionBy(UNIT, "_b").orderBy(F.col(CYCLE).desc()).rangeBetween(Window.unboundedPreceding, -1)
    )
    r = r.withColumn("_in_bucket", F.min("timestamp").over(within))
    j = r.join(suffix, [UNIT, "_b"], "left")
    earliest_higher = F.least(F.col("_in_bucket"), F.col("_later_buckets"))
    delay = (
        F.unix_micros(F.col("timestamp").cast("timestamp")) - F.unix_micros(earliest_higher.cast("timestamp"))
    ).cast("double") / F.lit(1_000_000.0)
    return (
        j.withColumn("_earliest", earliest_higher)
        .filter(F.col("_earliest").isNotNull() & (F.col("_earliest") < F.col("timestamp")))
        .select("id", UNIT, CYCLE, "timestamp", delay.alias("delay_seconds"))
    )


def cascade_delete(telemetry: DataFrame, predictions: DataFrame, before) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove readings with any row timestamped before ``before``, and the predictions made from them.

    Returns (kept telemetry rows, kept predictions, removed reading ids). Predictions with a NULL
    or unmatched telemetry_id stay; alerts are not touched. Both removals are anti joins on the id.
    """
    cutoff = F.lit(before).cast("timestamp_ntz")
    removed = telemetry.filter(F.col("timestamp") < cutoff).select("id").distinct()
    kept_t = telemetry.join(removed, "id", "left_anti")
    kept_p = predictions.join(
        removed.withColumnRenamed("id", "telemetry_id"), "telemetry_id", "left_anti"
    ).select(*predictions.columns)
    return kept_t, kept_p, removed


def stuck_sensor_report(telemetry: DataFrame, sensors=None, size: int = 5, bucket_cycles: int = 4096) -> DataFrame:
    """Readings at which a drifting sensor has repeated one exact value over the unit's last ``size`` readings.

    Wear makes the model sensors drift with noise, so a run of identical values points at a frozen
    gateway or a dead channel rather than at the machine. Frames are the same (cycle, id) row frames
    as the rolling features, computed per (unit, cycle bucket); NaN counts as missing, and a frame
    with a missing value is not a run. One row per (reading, sensor) with the repeated value.
    """
    from fleethealth.operators.frames import trailing_frames
    from fleethealth.schemas import MODEL_SENSORS

    sensors = list(sensors or MODEL_SENSORS)
    rows = telemetry.filter(F.col(CYCLE).isNotNull()).select(
        "id", UNIT, CYCLE, *[nan_to_null(s).alias(s) for s in sensors]
    )
    aggs = {}
    for s in sensors:
        aggs[f"{s}__n"] = (lambda c: lambda w: F.count(F.col(c)).over(w))(s)
        aggs[f"{s}__lo"] = (lambda c: lambda w: F.min(F.col(c)).over(w))(s)
        aggs[f"{s}__hi"] = (lambda c: lambda w: F.max(F.col(c)).over(w))(s)
    framed = trailing_frames(rows, [UNIT], CYCLE, "id", aggs, size, bucket_cycles=bucket_cycles, dedup=True)
    stuck = F.array(*[
        F.when((F.col(f"{s}__n") == size) & (F.col(f"{s}__lo") == F.col(f"{s}__hi")),
               F.struct(F.lit(s).alias("sensor"), F.col(f"{s}__lo").alias("value")))
        for s in sensors
    ])
    return (
        framed.select("id", UNIT, CYCLE, F.explode(F.filter(stuck, lambda e: e.isNotNull())).alias("_s"))
        .select("id", UNIT, CYCLE, "_s.sensor", "_s.value")
    )
