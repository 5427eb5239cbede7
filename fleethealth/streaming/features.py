"""Rolling features kept current per unit as readings stream in.

Each micro-batch is worked out with window functions over whole columns. A reading whose cycle is at
or below the highest one of its unit before it is late: it comes out flagged, with NULL features, and
leaves the frames alone. Two things carry over from batch to batch, and both are tables on disk:

* the last readings that each unit's next frame can reach, one small snapshot for each batch;
* the features written so far, whose ids tell a replayed copy from a reading that was never seen,
  however old that one is. Copies have the timestamp of their reading, so only the part of the table
  that lies within the batch's own ids and timestamps is looked at, and of that two columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleethealth.functions import nan_to_null
from fleethealth.operators.frames import rolling_mean, rolling_std
from fleethealth.schemas import CYCLE, MODEL_SENSORS, ROLL_SIZE, UNIT, roll_mean_name, roll_std_name
from fleethealth.streaming.sinks import Snapshots, batch_folder, last_batch, read_batches, write_batch

CARRIED = ["op_setting_1", "op_setting_2"]


def output_schema(sensors: Sequence[str] = MODEL_SENSORS, size: int = ROLL_SIZE) -> T.StructType:
    """Keys, the late flag, the base values of the reading, then mean and deviation per sensor."""
    fields = [
        T.StructField("id", T.LongType()), T.StructField(UNIT, T.IntegerType()), T.StructField(CYCLE, T.IntegerType()),
        T.StructField("timestamp", T.TimestampNTZType()), T.StructField("late", T.BooleanType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in [*CARRIED, *sensors]]
    fields += [T.StructField(name(s, size), T.DoubleType()) for s in sensors for name in (roll_mean_name, roll_std_name)]
    return T.StructType(fields)


def unseen(rows: DataFrame, path: str, batch_id: int, redelivery: dt.timedelta | None = None) -> DataFrame:
    """One row for each reading that no earlier batch wrote under ``path``.

    With ``redelivery``, copies are taken to come while the newest reading is at most so much younger;
    what is older isn't looked up any more.
    """
    distinct = rows.dropDuplicates(["id"])
    if last_batch(rows.sparkSession, path, batch_id) is None:
        return distinct
    earlier = read_batches(rows.sparkSession, path, output_schema(), before=batch_id)
    # Copies don't move the bounds, so these need no shuffle.
    low, high, since, until = rows.agg(F.min("id"), F.max("id"), F.min("timestamp"), F.max("timestamp")).first()
    if low is None:
        return distinct
    if redelivery is not None:
        since = max(since, until - redelivery)
    known = earlier.filter(F.col("id").between(low, high) & F.col("timestamp").between(F.lit(since), F.lit(until)))
    return distinct.join(known.select("id"), "id", "left_anti")


def with_frames(new: DataFrame, before: DataFrame | None, sensors: Sequence[str] = MODEL_SENSORS, size: int = ROLL_SIZE) -> DataFrame:
    """Features of ``new`` readings, given the last ones of each unit from ``before`` them.

    Readings count in the order of their timestamps, then ids. Those that aren't late have rising
    cycles, so their frames are the last rows by cycle.
    """
    rows = new.withColumn("_new", F.lit(True))
    if before is not None:
        rows = rows.unionByName(before.select(*new.columns).withColumn("_new", F.lit(False)))
    arrival = Window.partitionBy(UNIT).orderBy("_new", "timestamp", "id").rowsBetween(Window.unboundedPreceding, -1)
    judged = rows.withColumn("late", F.col("_new") & F.coalesce(F.col(CYCLE) <= F.max(CYCLE).over(arrival), F.lit(False)))
    frame = Window.partitionBy(UNIT, "late").orderBy(CYCLE).rowsBetween(1 - size, 0)
    means = {roll_mean_name(s, size): rolling_mean(s)(frame) for s in sensors}
    deviations = {roll_std_name(s, size): rolling_std(s)(frame) for s in sensors}
    framed = judged.withColumns({name: F.when(~F.col("late"), value) for name, value in (means | deviations).items()})
    return framed.filter("_new").select(*output_schema(sensors, size).fieldNames())


def feature_batch(batch: DataFrame, batch_id: int, out: str, kept: Snapshots, redelivery: dt.timedelta | None = None) -> DataFrame:
    """Write a batch's features and the frames for the next one under ``out``; return the features as stored."""
    spark, path = batch.sparkSession, f"{out}/features"
    before = kept.before(spark, f"{out}/frames", batch_id)
    values = [nan_to_null(c).alias(c) for c in [*CARRIED, *MODEL_SENSORS]]
    new = unseen(batch.filter(F.col(CYCLE).isNotNull()).select("id", UNIT, CYCLE, "timestamp", *values), path, batch_id, redelivery)
    write_batch(with_frames(new, before).sortWithinPartitions("timestamp", "id"), path, batch_id)
    features = spark.read.schema(output_schema()).parquet(batch_folder(path, batch_id))

    latest = features.filter(~F.col("late")).select(*new.columns)
    if before is not None:
        latest = latest.unionByName(before.select(*new.columns))
    newest = Window.partitionBy(UNIT).orderBy(F.col(CYCLE).desc())
    kept.write(latest.withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") < ROLL_SIZE).drop("_rank"), f"{out}/frames", batch_id)
    return features


def stream_rolling_features(readings: DataFrame, out: str, checkpoint: str, redelivery: dt.timedelta | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream: features of every reading, with the ``late`` flag, are written under ``out``."""
    kept = Snapshots()

    def run(batch: DataFrame, batch_id: int) -> None:
        feature_batch(batch, batch_id, out, kept, redelivery)

    writer = readings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streamed_features(spark: SparkSession, out: str) -> DataFrame:
    """The features of every reading so far."""
    return read_batches(spark, f"{out}/features", output_schema()).select(*output_schema().fieldNames())
