"""Jobs that load histories into the telemetry log and score readings without a model."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth import session
from fleethealth.modeling.scoring import fallback_scores
from fleethealth.operators import history as HI
from fleethealth.schemas import DATASET, TELEMETRY_COLUMNS
from fleethealth.sources import logs as LG
from fleethealth.sources.tables import read_table


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def demo_backfill(
    spark: SparkSession,
    tables_dir: str,
    cutoffs: Mapping[tuple[str, int], int] = HI.DEMO_CUTOFFS,
    log_path: str | None = None,
) -> DataFrame:
    """Seed a telemetry log with chosen units' histories up to a cutoff each; return the rows written."""
    session.configure(spark)
    rows = HI.backfill_history(read_table(spark, tables_dir, "run_history"), cutoffs)
    log_path = log_path or f"{session.run_folder(spark, 'backfill')}/telemetry_logs"
    existing = LG.read_log(spark, log_path, "telemetry_logs")
    start = LG.highest_id(existing)
    loaded_at = _now()
    LG.append_log(rows.drop(DATASET), "telemetry_logs", log_path, now=loaded_at, start_id=start)
    log = LG.read_log(spark, log_path, "telemetry_logs")
    return log.filter(F.col("id") > F.lit(start)).select(*TELEMETRY_COLUMNS)


def incremental_cycle_load(spark: SparkSession, tables_dir: str, dataset: str = "DS1", n: int = 1,
                           log_path: str | None = None) -> DataFrame:
    """Each unit's next ``n`` source cycles past its mark in the telemetry log.

    The loaded rows are appended, with new ids and the load time, to the log at ``log_path`` (a new
    log by default). Marks and ids in use are taken from the stored log and that log together, so
    loading again continues where the last load ended.
    """
    session.configure(spark)
    source = read_table(spark, tables_dir, "run_history").filter(F.col(DATASET) == F.lit(dataset))
    log = read_table(spark, tables_dir, "telemetry_logs")
    out = session.run_folder(spark, "incremental")
    target = log_path or f"{out}/telemetry_logs"
    before = LG.read_log(spark, target, "telemetry_logs")
    log = log if before is None else log.unionByName(before)
    loaded = HI.ingest_next_cycles(source, log, n)
    loaded.write.mode("errorifexists").parquet(f"{out}/loaded")
    loaded = spark.read.parquet(f"{out}/loaded")
    LG.append_log(loaded.drop(DATASET), "telemetry_logs", target, now=_now(), start_id=LG.highest_id(log))
    return loaded


INCREMENTAL_CYCLE_LOAD_SQL = """
WITH marks AS (SELECT unit_number, max(time_in_cycles) AS mark FROM telemetry_logs GROUP BY unit_number)
SELECT DISTINCT s.unit_number, s.time_in_cycles,
  CASE WHEN isnan(op_setting_1) THEN NULL ELSE op_setting_1 END AS op_setting_1,
  CASE WHEN isnan(op_setting_2) THEN NULL ELSE op_setting_2 END AS op_setting_2,
  CASE WHEN isnan(op_setting_3) THEN NULL ELSE op_setting_3 END AS op_setting_3,
  """ + ",\n  ".join(f"CASE WHEN isnan(sensor_{i}) THEN NULL ELSE sensor_{i} END AS sensor_{i}" for i in range(1, 22)) + """,
  s.dataset
FROM run_history s LEFT JOIN marks m ON m.unit_number = s.unit_number
WHERE s.dataset = 'DS1' AND s.time_in_cycles > coalesce(m.mark, 0) AND s.time_in_cycles <= coalesce(m.mark, 0) + 1
"""


def fallback_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction rows for every reading scored by cycle count alone."""
    session.configure(spark)
    t = read_table(spark, tables_dir, "telemetry_logs").select("id", "unit_number", "time_in_cycles").dropDuplicates(["id"])
    return fallback_scores(t)


FALLBACK_RISK_SCORE_SQL = """
SELECT DISTINCT id AS telemetry_id, unit_number, least(1.0, CAST(time_in_cycles AS DOUBLE) / 300) AS failure_probability,
  CAST(least(1.0, CAST(time_in_cycles AS DOUBLE) / 300) > 0.5 AS INTEGER) AS predicted_label, 'fallback' AS model_version
FROM telemetry_logs WHERE time_in_cycles IS NOT NULL
"""
