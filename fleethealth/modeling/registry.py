"""Versioned model bundles, the run table and the current-model pointer, all in the shared folder.

A bundle is one saved ``PipelineModel`` (scaler stage, feature assembler, classifier) plus a
small card recording the feature order and validation metrics. Runs append one row per model to
the run table. The pointer is an append-only table of (version, path, published_at); the newest
row is current. It is written last, so a failed run never leaves a half-published model behind.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleethealth.session import work_root

CARD_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("features", T.ArrayType(T.StringType()), False),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType()), True),
        T.StructField("params", T.MapType(T.StringType(), T.StringType()), True),
    ]
)
POINTER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("published_at", T.TimestampNTZType(), False),
    ]
)


def registry_root(spark: SparkSession, root: str | None = None) -> str:
    return (root or f"{work_root(spark)}/models").rstrip("/")


def new_version(model: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{model}-{stamp}-{uuid.uuid4().hex[:6]}"


def bundle_path(root: str, version: str) -> str:
    return f"{root}/bundles/{version}"


def save_bundle(spark: SparkSession, root: str, version: str, model: str, pipeline: PipelineModel,
                features: list[str], metrics: dict[str, float], params: dict[str, str]) -> str:
    path = bundle_path(root, version)
    pipeline.write().save(f"{path}/pipeline")
    card = spark.createDataFrame(
        [(version, model, list(features), {k: float(v) for k, v in metrics.items() if v is not None},
          {k: str(v) for k, v in params.items()})],
        CARD_SCHEMA,
    )
    card.coalesce(1).write.json(f"{path}/card")
    return path


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Move the current-model pointer to ``version`` by appending one row."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(version, bundle_path(root, version), now)], POINTER_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root}/current")


def append_runs(spark: SparkSession, root: str, runs: DataFrame) -> None:
    runs.coalesce(1).write.mode("append").parquet(f"{root}/runs")
