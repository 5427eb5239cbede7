"""The daily run: log what the gateways sent, score it, raise alerts, resolve others, publish each machine's state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleethealth import session
from fleethealth.modeling import registry
from fleethealth.modeling.scoring import score_features
from fleethealth.operators.alerts import raise_alerts, resolve_alerts
from fleethealth.operators.features import feature_matrix, reached_by
from fleethealth.operators.health import latest_prediction, open_alert_counts
from fleethealth.schemas import ALERT_SCHEMA, CYCLE, PREDICTION_SCHEMA, TELEMETRY_COLUMNS, UNIT
from fleethealth.sources.logs import fill_defaults, highest_id
from fleethealth.sources.tables import read_table
from fleethealth.streaming import ingest as SI
from fleethealth.streaming.sinks import BATCH_COLUMN, read_batches, write_batch


def score_new_readings(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Predictions for ``new`` readings, dated by them, with features over both logs together."""
    context = reached_by(new, earlier).withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    features = feature_matrix(context, extra=["_new"], dedup=True).filter("_new").drop("_new")
    bundle = registry.current_bundle(new.sparkSession)
    if bundle is None:
        scored = score_features(features, None, None)
    else:
        version, model, names = bundle
        scored = score_features(features, model, version, names)
    return scored.join(new.select(F.col("id").alias("telemetry_id"), "timestamp"), "telemetry_id")


def fleet_state(earlier: DataFrame, new: DataFrame, predictions: DataFrame, resolved: DataFrame, raised: DataFrame) -> DataFrame:
    """One row per unit with readings: what is new, its cycles, its current risk and its open alerts."""
    readings = earlier.select(UNIT, CYCLE, F.lit(0).alias("_new")).unionByName(new.select(UNIT, CYCLE, F.lit(1).alias("_new")))
    units = readings.groupBy(UNIT).agg(F.sum("_new").alias("new_readings"), F.max(CYCLE).alias("total_cycles"))
    current = latest_prediction(predictions).select(UNIT, F.col("failure_probability").alias("current_failure_probability"))
    still_open = open_alert_counts(resolved).select(UNIT, F.col("open_alerts").alias("earlier_open_alerts"))
    new_alerts = raised.groupBy(UNIT).agg(F.count("*").alias("new_alerts"))
    state = units.join(current, UNIT, "left").join(still_open, UNIT, "left").join(new_alerts, UNIT, "left")
    return state.fillna(0, ["earlier_open_alerts", "new_alerts"])


def daily_fleet_update(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Bring the fleet up to date with the feed's backlog and operators' resolutions; return each unit's state.

    What the run adds goes to logs under ``log_dir`` (a new folder by default): readings, quarantined
    messages with their reasons, predictions, alerts, and earlier alerts with their resolutions. Later
    runs with the same folder build on them and log no message again. Each log gets its part of a run at
    once when it is complete, and the state last, so a run that broke off is finished by the next one.
    """
    session.configure(spark)
    out = log_dir or session.run_folder(spark, "daily_update")
    states = read_batches(spark, f"{out}/state")
    run = 0 if states is None else states.agg(F.max(BATCH_COLUMN)).first()[0] + 1

    stored = read_table(spark, tables_dir, "telemetry_logs")
    offset = SI.id_offset(spark, out, stored)
    SI.ingest_batch(read_table(spark, tables_dir, "reading_feed"), run, f"{out}/readings", f"{out}/quarantine", offset)
    logged = spark.read.schema(SI.LOGGED_SCHEMA).parquet(f"{out}/readings")
    new = logged.filter(F.col(BATCH_COLUMN) == run).select(*TELEMETRY_COLUMNS)
    earlier = stored.unionByName(logged.filter(F.col(BATCH_COLUMN) < run).select(*TELEMETRY_COLUMNS))

    def append(rows: DataFrame, name: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
        """Add this run's rows to a log under new ids; return all earlier rows and the new ones."""
        before, path = read_table(spark, tables_dir, name), f"{out}/{name}"
        if run:
            before = before.unionByName(read_batches(spark, path, schema, before=run).drop(BATCH_COLUMN))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        write_batch(fill_defaults(rows, name, highest_id(before), now), path, run)
        return before, read_batches(spark, path, schema).filter(F.col(BATCH_COLUMN) == run).drop(BATCH_COLUMN)

    old_predictions, predictions = append(score_new_readings(new, earlier), "prediction_logs", PREDICTION_SCHEMA)
    old_alerts, raised = append(raise_alerts(predictions).drop("prediction_id"), "alerts", ALERT_SCHEMA)
    write_batch(resolve_alerts(old_alerts, read_table(spark, tables_dir, "alert_resolutions")), f"{out}/resolved_alerts", run)
    resolved = read_batches(spark, f"{out}/resolved_alerts").filter(F.col(BATCH_COLUMN) == run)
    write_batch(fleet_state(earlier, new, old_predictions.unionByName(predictions), resolved, raised), f"{out}/state", run)
    return read_batches(spark, f"{out}/state").filter(F.col(BATCH_COLUMN) == run).drop(BATCH_COLUMN)
