"""Scoring streamed readings, logging predictions and raising alerts, one micro-batch at a time.

The published model is looked up at the start of every micro-batch, so a retrained model is
picked up between batches without restarting the stream. Late readings are not scored. Each
batch writes its predictions and alerts to a folder of its own, once, so a replayed batch leaves
exactly one copy. Alerts are raised from the predictions as logged, so the two agree even if a model
was published before the replay. Prediction and alert ids are the reading id: one prediction per reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleethealth.functions import alert_message
from fleethealth.modeling import registry
from fleethealth.modeling.scoring import SCORE_COLUMNS, score_features
from fleethealth.schemas import UNIT
from fleethealth.streaming.features import feature_batch
from fleethealth.streaming.sinks import Snapshots, batch_folder, write_batch


def score_batch(features: DataFrame, batch_id: int, out: str, registry_root: str | None = None) -> None:
    spark = features.sparkSession
    fresh = features.filter(~F.col("late"))
    bundle = registry.current_bundle(spark, registry_root)
    if bundle is None:
        scored = score_features(fresh, None, None, keep=["timestamp"])
    else:
        version, model, names = bundle
        scored = score_features(fresh, model, version, names, keep=["timestamp"])
    scored = scored.select(*SCORE_COLUMNS, "timestamp")
    write_batch(scored, f"{out}/predictions", batch_id)
    logged = spark.read.schema(scored.schema).parquet(batch_folder(f"{out}/predictions", batch_id))
    alerts = logged.filter(F.col("severity").isNotNull()).select(
        F.col("telemetry_id").alias("id"), "timestamp", UNIT, "severity",
        alert_message(F.col("severity"), F.col(UNIT)).alias("message"), F.lit(False).alias("resolved"),
    )
    write_batch(alerts, f"{out}/alerts", batch_id)


def stream_score_and_alert(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str, registry_root: str | None = None,
                           redelivery: dt.timedelta | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream: rolling features per unit, then scoring and alerting per micro-batch."""
    kept = Snapshots()

    def run(batch: DataFrame, batch_id: int) -> None:
        score_batch(feature_batch(batch, batch_id, out, kept, redelivery), batch_id, out, registry_root)

    writer = readings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streamed_predictions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/predictions").select(*SCORE_COLUMNS)
