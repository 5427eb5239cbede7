"""Readings that got no prediction in time, found while readings and predictions stream in.

Both logs arrive in the order of their timestamps, but either may run ahead of the other. A reading is
open while a prediction in time could still come: until both streams are past its limit. Open readings
are handed on from batch to batch, so their number depends on how far the streams are apart and not on
how long they run. Predictions are logged, and new readings look up those that came before them by id
and time. What is past the limit without a prediction is written once and stays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleethealth.schemas import CYCLE, UNIT
from fleethealth.streaming.sinks import Snapshots, last_snapshot, read_batches, write_batch
from fleethealth.streaming.summaries import SOURCE, envelope

LIMIT = dt.timedelta(minutes=10)
READING = ["id", UNIT, CYCLE, "timestamp"]
_PREDICTED = "telemetry_id long, timestamp timestamp_ntz"


def _without_prediction(readings: DataFrame, predictions: DataFrame, limit: dt.timedelta) -> DataFrame:
    """Readings that none of the predictions was made from in time."""
    apart = F.abs(F.unix_micros(F.col("p.timestamp").cast("timestamp")) - F.unix_micros(F.col("r.timestamp").cast("timestamp")))
    in_time = (F.col("p.telemetry_id") == F.col("r.id")) & (apart <= round(limit.total_seconds() * 1_000_000))
    return readings.alias("r").join(predictions.alias("p"), in_time, "left_anti")


def unscored_batch(batch: DataFrame, batch_id: int, out: str, kept: Snapshots, limit: dt.timedelta = LIMIT) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        readings = batch.filter(F.col(SOURCE) == "telemetry_logs").select(*READING).dropDuplicates(["id"])
        predictions = batch.filter((F.col(SOURCE) == "prediction_logs") & F.col("telemetry_id").isNotNull()).select("telemetry_id", "timestamp")
        write_batch(predictions.sortWithinPartitions("telemetry_id"), f"{out}/predictions", batch_id)

        unmatched = readings
        earlier = read_batches(spark, f"{out}/predictions", spark.createDataFrame([], _PREDICTED).schema, before=batch_id)
        low, high, since, until = readings.agg(F.min("id"), F.max("id"), F.min("timestamp"), F.max("timestamp")).first()
        if low is not None:
            near = F.col("telemetry_id").between(low, high) & F.col("timestamp").between(F.lit(since - limit), F.lit(until + limit))
            unmatched = _without_prediction(unmatched, earlier.filter(near), limit)
        still_open = kept.before(spark, f"{out}/open", batch_id)
        if still_open is not None:
            unmatched = unmatched.unionByName(still_open)
        unmatched = _without_prediction(unmatched, predictions, limit).persist()

        newest = batch.groupBy(SOURCE).agg(F.max("timestamp").alias("newest"))
        before = kept.before(spark, f"{out}/newest", batch_id)
        newest = kept.write((newest if before is None else newest.unionByName(before)).groupBy(SOURCE).agg(F.max("newest").alias("newest")), f"{out}/newest", batch_id)
        reached = dict(newest.collect())
        both = min(reached.values()) if len(reached) == 2 else None
        settled = F.lit(False) if both is None else F.col("timestamp") < F.lit(both - limit)
        write_batch(unmatched.filter(settled), f"{out}/unscored", batch_id)
        kept.write(unmatched.filter(~settled), f"{out}/open", batch_id)
        unmatched.unpersist()
    finally:
        batch.unpersist()


def stream_unscored_readings(readings: DataFrame, predictions: DataFrame, out: str, checkpoint: str, limit: dt.timedelta = LIMIT, available_now: bool = True) -> StreamingQuery:
    """Keep the list of readings without a prediction in time current from streams of both logs."""
    kept = Snapshots()
    streams = {
        "telemetry_logs": readings.select(*READING),
        "prediction_logs": predictions.select("telemetry_id", "timestamp"),
    }
    writer = envelope(streams).writeStream.foreachBatch(lambda df, bid: unscored_batch(df, bid, out, kept, limit)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def unscored_readings(spark: SparkSession, out: str, limit: dt.timedelta = LIMIT) -> DataFrame:
    """Readings without a prediction in time, once the newest reading is more than ``limit`` younger.

    Where predictions lag behind, those that are missing so far count as missing until they come.
    """
    newest = last_snapshot(spark, f"{out}/newest").filter(F.col(SOURCE) == "telemetry_logs").first()
    still_open = last_snapshot(spark, f"{out}/open")
    past: Column = F.lit(False) if newest is None else F.col("timestamp") < F.lit(newest["newest"] - limit)
    settled = read_batches(spark, f"{out}/unscored", still_open.schema).select(*READING)
    return settled.unionByName(still_open.filter(past)).dropDuplicates(["id"])
