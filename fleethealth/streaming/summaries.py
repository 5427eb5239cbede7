"""Per-unit summaries kept current as several logs stream in.

The logs arrive as separate streams, unioned into one query so a single ``foreachBatch`` sees
every change in order. What is kept per unit are totals that merge: sums, counts and maxima. A
micro-batch works out what its own rows add to them and writes a new snapshot of the totals and of
the summary they give. It looks into earlier rows only for those that its own refer to, such as the
reading behind a late prediction: these are found by id, in a few narrow columns and in the row
groups whose id range overlaps the batch's. Every batch writes its folders once, so a replay or a
restart from the checkpoint changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleethealth.schemas import ALERT_SCHEMA, CYCLE, PREDICTION_SCHEMA, RESOLUTION_SCHEMA, TELEMETRY_SCHEMA, UNIT
from fleethealth.streaming.sinks import Snapshots, file_stream, last_snapshot, read_batches, write_batch

SOURCE = "_source"


def envelope(streams: dict[str, DataFrame]) -> DataFrame:
    """Union differently shaped streams into one, tagging each row with its source name."""
    merged = None
    for name, df in streams.items():
        tagged = df.withColumn(SOURCE, F.lit(name))
        merged = tagged if merged is None else merged.unionByName(tagged, allowMissingColumns=True)
    return merged


def _earlier(spark: SparkSession, path: str, schema: StructType, batch_id: int, key: str, wanted: DataFrame) -> DataFrame:
    """Rows that earlier batches logged under ``path`` whose ``key`` is among the ids ``wanted``."""
    rows = read_batches(spark, path, schema, before=batch_id)
    lowest, highest = wanted.agg(F.min("id"), F.max("id")).first()
    return rows.filter(F.col(key).between(F.lit(lowest), F.lit(highest))).join(wanted.select(F.col("id").alias(key)).distinct(), key, "left_semi")


def _add_to_totals(spark: SparkSession, out: str, batch_id: int, added: list[DataFrame], kept: Snapshots, sums: list[str], maxima: tuple[str, ...] = ()) -> DataFrame:
    """Merge what a batch adds per unit into the last totals; write and return the new ones."""
    earlier = kept.before(spark, f"{out}/totals", batch_id)
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), added if earlier is None else [earlier, *added])
    totals = parts.groupBy(UNIT).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums], *[F.max(c).alias(c) for c in maxima])
    return kept.write(totals, f"{out}/totals", batch_id)


def current_summary(spark: SparkSession, out: str) -> DataFrame:
    return last_snapshot(spark, f"{out}/summary")


HEALTH_SOURCES = {"telemetry_logs": TELEMETRY_SCHEMA, "prediction_logs": PREDICTION_SCHEMA, "alerts": ALERT_SCHEMA}


def _linked_predictions(predictions: DataFrame, suffix: str) -> DataFrame:
    """Per reading id, how many predictions were made from it and the sum of their probabilities."""
    return predictions.groupBy(F.col("telemetry_id").alias("id")).agg(F.count("*").alias(f"n_{suffix}"), F.sum("failure_probability").alias(f"p_{suffix}"))


def _reading_totals(readings: DataFrame, predictions: DataFrame, batch_id: int, out: str) -> DataFrame:
    """What a batch adds to the unit totals that go through readings: linked predictions and joined rows.

    A reading that is new brings all predictions made from it so far; one known before, only the batch's.
    """
    spark = readings.sparkSession
    linked = predictions.filter(F.col("telemetry_id").isNotNull())
    own = readings.select("id", UNIT).dropDuplicates(["id"])
    wanted = own.select("id").unionByName(linked.select(F.col("telemetry_id").alias("id")))
    known = _earlier(spark, f"{out}/history/telemetry_logs", TELEMETRY_SCHEMA, batch_id, "id", wanted).select("id", UNIT).dropDuplicates(["id"])
    before = _earlier(spark, f"{out}/history/prediction_logs", PREDICTION_SCHEMA, batch_id, "telemetry_id", wanted)
    rows = (
        known.withColumn("known", F.lit(True)).unionByName(own.join(known, "id", "left_anti").withColumn("known", F.lit(False)))
        .join(_linked_predictions(linked, "now"), "id", "left").join(_linked_predictions(before, "before"), "id", "left")
        .fillna(0, ["n_now", "p_now", "n_before", "p_before"])
    )
    both = F.greatest(F.lit(1), F.col("n_now") + F.col("n_before"))
    return rows.groupBy(UNIT).agg(
        F.count_if(~F.col("known")).alias("readings"),
        F.sum(F.col("n_now") + F.when(F.col("known"), 0).otherwise(F.col("n_before"))).alias("predictions"),
        F.sum(F.col("p_now") + F.when(F.col("known"), 0.0).otherwise(F.col("p_before"))).alias("probability"),
        F.sum(both - F.when(F.col("known"), F.greatest(F.lit(1), F.col("n_before"))).otherwise(0)).alias("joined_rows"),
    )


def health_batch(batch: DataFrame, batch_id: int, out: str, kept: Snapshots) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        t, p, a = (batch.filter(F.col(SOURCE) == name).select(*schema.fieldNames()) for name, schema in HEALTH_SOURCES.items())
        write_batch(t.select("id", UNIT).sortWithinPartitions("id"), f"{out}/history/telemetry_logs", batch_id)
        write_batch(p.select("telemetry_id", "failure_probability").sortWithinPartitions("telemetry_id"), f"{out}/history/prediction_logs", batch_id)
        added = [
            _reading_totals(t, p, batch_id, out),
            t.groupBy(UNIT).agg(F.max(CYCLE).alias("total_cycles")),
            p.groupBy(UNIT).agg(F.max(F.struct("timestamp", "id", "failure_probability")).alias("newest")),
            a.groupBy(UNIT).agg(F.count_if(~F.col("resolved")).alias("open_alerts_count")),
        ]
        sums = ["readings", "predictions", "probability", "joined_rows", "open_alerts_count"]
        totals = _add_to_totals(spark, out, batch_id, added, kept, sums, ("total_cycles", "newest"))
        summary = totals.filter("readings > 0").select(
            UNIT, "total_cycles", F.try_divide("probability", "predictions").alias("avg_failure_probability"),
            F.col("newest.failure_probability").alias("current_failure_probability"), "open_alerts_count",
            (F.col("open_alerts_count") * F.col("joined_rows")).alias("open_alerts_joined_rows"),
        )
        kept.write(summary, f"{out}/summary", batch_id)
    finally:
        batch.unpersist()


def stream_machine_health(spark: SparkSession, sources: dict[str, str], out: str, checkpoint: str,
                          max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the machine health summary current from file streams of the three logs."""
    streams = {name: file_stream(spark, sources[name], HEALTH_SOURCES[name], max_files) for name in HEALTH_SOURCES}
    kept = Snapshots()
    writer = envelope(streams).writeStream.foreachBatch(lambda df, bid: health_batch(df, bid, out, kept)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


ALERT_SOURCES = {"alerts": ALERT_SCHEMA, "alert_resolutions": RESOLUTION_SCHEMA}


def alert_count_batch(batch: DataFrame, batch_id: int, out: str, kept: Snapshots) -> None:
    """Count the batch's alerts, and close earlier ones that its actions are the first to resolve."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        a, r = (batch.filter(F.col(SOURCE) == name).select(*schema.fieldNames()) for name, schema in ALERT_SOURCES.items())
        write_batch(a.select("id", UNIT, "resolved").sortWithinPartitions("id"), f"{out}/history/alerts", batch_id)
        write_batch(r.select("alert_id").sortWithinPartitions("alert_id"), f"{out}/history/alert_resolutions", batch_id)
        actions = r.select(F.col("alert_id").alias("id")).distinct()
        wanted = a.select("id").unionByName(actions)
        done = _earlier(spark, f"{out}/history/alert_resolutions", RESOLUTION_SCHEMA, batch_id, "alert_id", wanted).select(F.col("alert_id").alias("id"))
        known = _earlier(spark, f"{out}/history/alerts", ALERT_SCHEMA, batch_id, "id", actions)
        closed = known.filter(~F.col("resolved")).join(done, "id", "left_anti")
        still_open = a.filter(~F.col("resolved")).join(done.unionByName(actions), "id", "left_anti")
        added = [
            a.groupBy(UNIT).agg(F.count("*").alias("total_alerts")),
            still_open.groupBy(UNIT).agg(F.count("*").alias("open_alerts")),
            closed.groupBy(UNIT).agg((-F.count("*")).alias("open_alerts")),
        ]
        totals = _add_to_totals(spark, out, batch_id, added, kept, ["open_alerts", "total_alerts"])
        kept.write(totals, f"{out}/summary", batch_id)
    finally:
        batch.unpersist()


def stream_open_alert_counts(spark: SparkSession, sources: dict[str, str], out: str, checkpoint: str,
                             max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep open and total alerts per unit current from streams of alerts and resolution actions."""
    streams = {name: file_stream(spark, sources[name], ALERT_SOURCES[name], max_files) for name in ALERT_SOURCES}
    kept = Snapshots()
    writer = envelope(streams).writeStream.foreachBatch(lambda df, bid: alert_count_batch(df, bid, out, kept)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
