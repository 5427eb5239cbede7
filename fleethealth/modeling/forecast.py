"""Forecasting how many cycles a machine has left, learnt from run-to-failure histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.modeling.training import history_row_key, training_partitions
from fleethealth.operators.features import feature_matrix, latest_features
from fleethealth.operators.labels import HISTORY_KEYS, remaining_useful_life
from fleethealth.schemas import CYCLE, MODEL_FEATURES


def _filled(rows: DataFrame) -> DataFrame:
    """Missing features as -1, which no setting or sensor average reaches, so that trees can tell them apart."""
    return rows.fillna(-1.0, subset=[c for c in MODEL_FEATURES if c != CYCLE])


def fit_remaining_life(history: DataFrame, trees: int = 60, max_depth: int = 10, seed: int = 42) -> PipelineModel:
    """A forest that predicts remaining life from the model features of one reading."""
    labelled = remaining_useful_life(history.filter(F.col(CYCLE).isNotNull()).withColumn("_row", history_row_key(history)))
    rows = _filled(feature_matrix(labelled, keys=HISTORY_KEYS, tie_col="_row", extra=["rul"]))
    rows = rows.repartition(training_partitions(history), *HISTORY_KEYS, "_row").persist(StorageLevel.MEMORY_AND_DISK)
    forest = RandomForestRegressor(labelCol="rul", numTrees=trees, maxDepth=max_depth, minInstancesPerNode=5, seed=seed)
    try:
        return Pipeline(stages=[VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features"), forest]).fit(rows)
    finally:
        rows.unpersist()


def forecast_units(model: PipelineModel, readings: DataFrame, keys: Sequence[str], tie_col: str) -> DataFrame:
    """Each unit's last cycle and the life predicted from its reading there, never below zero."""
    return model.transform(_filled(latest_features(readings, keys, tie_col))).select(
        *keys, F.col(CYCLE).alias("last_cycle"), F.greatest("prediction", F.lit(0.0)).alias("predicted_rul")
    )
