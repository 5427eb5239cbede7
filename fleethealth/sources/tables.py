"""Reading the stored logs and histories, and the reading-level clean-up every job shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.functions import nan_to_null
from fleethealth.schemas import (
    ALERT_SCHEMA,
    CYCLE,
    DATASET,
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    PREDICTION_SCHEMA,
    READING_VALUES,
    RESOLUTION_SCHEMA,
    TELEMETRY_SCHEMA,
)
from pyspark.sql import types as T

_SCHEMAS = {
    "telemetry_logs": TELEMETRY_SCHEMA,
    "prediction_logs": PREDICTION_SCHEMA,
    "alerts": ALERT_SCHEMA,
    "alert_resolutions": RESOLUTION_SCHEMA,
    "reading_feed": FEED_SCHEMA,
    "run_history": T.StructType(HISTORY_SCHEMA.fields + [T.StructField(DATASET, T.StringType(), True)]),
    "test_history": T.StructType(HISTORY_SCHEMA.fields + [T.StructField(DATASET, T.StringType(), True)]),
    "rul_truth": T.StructType(
        [
            T.StructField("unit_number", T.IntegerType(), True),
            T.StructField("rul", T.IntegerType(), True),
            T.StructField(DATASET, T.StringType(), True),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, projected and cast to its fixed schema.

    The cast is a no-op on well-formed files and keeps every downstream job on one schema
    whatever writer produced the file.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = _SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def clean_values(df: DataFrame, columns=READING_VALUES) -> DataFrame:
    """Turn NaN into NULL in the given value columns that the frame has."""
    present = set(df.columns)
    return df.select(
        *[nan_to_null(c).alias(c) if c in columns and c in present else F.col(c) for c in df.columns]
    )


def readings(telemetry: DataFrame, require_cycle: bool = True) -> DataFrame:
    """One row per reading id, NaN as NULL, optionally without readings lacking a cycle.

    Rows that share an id are replayed copies of one reading, so any one of them stands for it.
    Use this where a job needs distinct readings and no later shuffle can absorb the copies.
    """
    df = telemetry
    if require_cycle:
        df = df.filter(F.col(CYCLE).isNotNull())
    return clean_values(df.dropDuplicates(["id"]))
