"""Machines that fall silent, found on the live log as it comes in.

What is kept per unit are the spans of time in which it reported without a gap. A micro-batch adds
spans of its own, and spans close enough to each other merge, in whatever order their readings came.
So a batch reads its own rows and the spans so far, never the log, and late readings close gaps that
were reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleethealth.schemas import UNIT
from fleethealth.streaming.sinks import Snapshots, last_snapshot

GAP_HOURS = 6.0


def _gap(hours: float):
    return F.make_interval(secs=F.lit(hours * 3600))


def merge_spans(spans: DataFrame, gap_hours: float = GAP_HOURS) -> DataFrame:
    """Merge a unit's spans (``since``, ``until``) that are at most ``gap_hours`` apart."""
    order = Window.partitionBy(UNIT).orderBy("since", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("since") > before + _gap(gap_hours), F.lit(True)).cast("int")
    numbered = spans.withColumn("_starts", starts).withColumn("_span", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(UNIT, "_span").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_span")


def reporting_batch(batch: DataFrame, batch_id: int, out: str, gap_hours: float = GAP_HOURS, kept: Snapshots | None = None) -> None:
    kept = kept or Snapshots()
    window = F.session_window("timestamp", f"{round(gap_hours * 3_600_000_000)} microseconds")
    spans = batch.groupBy(UNIT, window.alias("_w")).agg(F.min("timestamp").alias("since"), F.max("timestamp").alias("until")).drop("_w")
    earlier = kept.before(batch.sparkSession, f"{out}/summary", batch_id)
    if earlier is not None:
        spans = spans.unionByName(earlier)
    kept.write(merge_spans(spans, gap_hours), f"{out}/summary", batch_id)


def stream_reporting_spans(readings: DataFrame, out: str, checkpoint: str, gap_hours: float = GAP_HOURS, available_now: bool = True) -> StreamingQuery:
    """Keep the spans in which each unit reported current from a stream of readings."""
    kept = Snapshots()
    writer = readings.select(UNIT, "timestamp").writeStream.foreachBatch(lambda df, bid: reporting_batch(df, bid, out, gap_hours, kept)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def reporting_gaps(spark: SparkSession, out: str, gap_hours: float = GAP_HOURS) -> DataFrame:
    """Every gap so far, one row each; ``silent_until`` is NULL while a unit is still silent.

    An open gap is measured to the newest reading of the whole fleet.
    """
    spans = last_snapshot(spark, f"{out}/summary")
    newest = spans.select(F.max("until").alias("newest"))
    following = F.lead("since").over(Window.partitionBy(UNIT).orderBy("since"))
    ends = spans.select(UNIT, F.col("until").alias("silent_from"), following.alias("silent_until"), newest.scalar().alias("_newest"))
    length = F.unix_micros(F.coalesce("silent_until", "_newest").cast("timestamp")) - F.unix_micros(F.col("silent_from").cast("timestamp"))
    gaps = ends.withColumn("hours", length / 3_600_000_000)
    return gaps.filter(F.col("hours") > gap_hours).select(UNIT, "silent_from", "silent_until", "hours")
