"""Training the failure classifiers with Spark MLlib and publishing the best one.

The job labels run-to-failure histories, builds the 39 rolling features per unit, holds out a
fifth of the units, scales with training statistics, fits a random forest and gradient-boosted
trees, evaluates both on the held-out units, and publishes the one with the higher class-1 F1.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleethealth.modeling import registry
from fleethealth.operators.evaluation import classification_metrics, roc_auc
from fleethealth.operators.features import feature_matrix
from fleethealth.operators.labels import failure_label, remaining_useful_life
from fleethealth.operators.prepare import fit_standard_scaler, scaled_name, scaler_statement, split_by_unit
from fleethealth.schemas import (
    DATASET,
    FAILURE_HORIZON,
    LABEL_THRESHOLD,
    MODEL_FEATURES,
    READING_VALUES,
    UNIT,
)

HISTORY_KEYS = [DATASET, UNIT]
# Partitions of the cached training rows: at least so many, and one for so many rows.
TRAINING_PARTITIONS = 8
PARTITION_ROWS = 250_000
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"


@dataclass
class ForestParams:
    trees: int = 100
    max_depth: int = 8
    seed: int = 42


@dataclass
class BoostingParams:
    rounds: int = 100
    max_depth: int = 5
    step: float = 0.1
    seed: int = 42


@dataclass
class TrainingData:
    """Labelled feature rows split by unit, NULL-feature rows removed and counted."""

    train: DataFrame
    validation: DataFrame
    train_units: int
    validation_units: int
    train_rows: int
    dropped_rows: int
    scaler: dict = field(default_factory=dict)
    cached: DataFrame | None = None

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


def history_row_key(df: DataFrame) -> F.Column:
    """A deterministic key for a history row: exact repeated lines share it, others differ."""
    return F.xxhash64(*[F.col(c) for c in [DATASET, UNIT, "time_in_cycles", *READING_VALUES]])


def labelled_features(history: DataFrame, horizon: int = FAILURE_HORIZON) -> DataFrame:
    """The 39 features of every history row with its ``failure`` label.

    Repeated lines are rows like any other. Frames follow (cycle, row key), so different rows for
    one cycle get a stable order, and the order of equal ones makes no difference.
    """
    rows = history.filter(F.col("time_in_cycles").isNotNull()).withColumn("_row", history_row_key(history))
    labelled = failure_label(remaining_useful_life(rows, HISTORY_KEYS), horizon)
    return feature_matrix(labelled, keys=HISTORY_KEYS, tie_col="_row", extra=["failure"])


def training_partitions(history: DataFrame) -> int:
    """How many partitions the training rows of a history get, so that none outgrows a task.

    The forest samples rows per partition, so the same history gives the same model only with the same
    number. It follows the number of rows alone, and not the cluster.
    """
    return max(TRAINING_PARTITIONS, -(-history.count() // PARTITION_ROWS))


def tagged_features(history: DataFrame, validation: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Labelled feature rows tagged with their unit's ``side`` and ``_complete`` (all 39 set), and the sides."""
    features = labelled_features(history)
    sides = split_by_unit(history.filter(F.col("time_in_cycles").isNotNull()), validation, seed, HISTORY_KEYS)
    complete = F.lit(True)
    for c in MODEL_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return features.join(sides, HISTORY_KEYS, "inner").withColumn("_complete", complete), sides


def training_rows(history: DataFrame, validation: float = 0.2, seed: int = 42) -> DataFrame:
    """The rows a model is fitted on: complete feature rows of the training units."""
    tagged, _ = tagged_features(history, validation, seed)
    return tagged.filter(F.col("_complete") & (F.col("side") == "train"))


def prepare_training_data(history: DataFrame, validation: float = 0.2, seed: int = 42,
                          partitions: int | None = None) -> TrainingData:
    """Split, label and cache the rows for fitting, in ``partitions`` or as many as suit the history."""
    partitions = partitions or training_partitions(history)
    tagged, _ = tagged_features(history, validation, seed)
    tagged = tagged.repartition(partitions, *HISTORY_KEYS, "_row").sortWithinPartitions(*HISTORY_KEYS, "_row")
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    # Every unit of the split has feature rows (both come from the rows with a cycle), so the
    # cached rows give the unit counts too, without running the split again.
    counts = tagged.groupBy("side").agg(
        F.count_if(F.col("_complete")).alias("kept"),
        F.count_if(~F.col("_complete")).alias("dropped"),
        F.count_distinct(*[F.col(k) for k in HISTORY_KEYS]).alias("units"),
    ).collect()  # two rows, one per side
    by_side = {r["side"]: r for r in counts}
    units = {side: r["units"] for side, r in by_side.items()}
    train = tagged.filter(F.col("_complete") & (F.col("side") == "train"))
    val = tagged.filter(F.col("_complete") & (F.col("side") == "validation"))
    dropped = sum(r["dropped"] for r in counts)
    return TrainingData(
        train=train,
        validation=val,
        train_units=int(units.get("train", 0)),
        validation_units=int(units.get("validation", 0)),
        train_rows=int(by_side["train"]["kept"]) if "train" in by_side else 0,
        dropped_rows=int(dropped),
        scaler=fit_standard_scaler(train, MODEL_FEATURES),
        cached=tagged,
    )


def _pipeline(classifier, scaler: dict) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement=scaler_statement(scaler)),
            VectorAssembler(inputCols=[scaled_name(c) for c in MODEL_FEATURES], outputCol="features", handleInvalid="error"),
            classifier,
        ]
    )


def fit_random_forest(data: TrainingData, params: ForestParams = ForestParams()) -> PipelineModel:
    rf = RandomForestClassifier(
        labelCol="failure", featuresCol="features", numTrees=params.trees, maxDepth=params.max_depth, seed=params.seed
    )
    return _pipeline(rf, data.scaler).fit(data.train)


def fit_boosted_trees(data: TrainingData, params: BoostingParams = BoostingParams()) -> PipelineModel:
    gbt = GBTClassifier(
        labelCol="failure", featuresCol="features", maxIter=params.rounds, maxDepth=params.max_depth,
        stepSize=params.step, seed=params.seed,
    )
    return _pipeline(gbt, data.scaler).fit(data.train)


def fit_both(data: TrainingData, forest: ForestParams = ForestParams(),
             boosting: BoostingParams = BoostingParams()) -> tuple[PipelineModel, PipelineModel]:
    """Fit the forest and the boosted trees at the same time from two driver threads.

    Boosting runs its rounds one after another, each a few small jobs, so the cluster has room
    for the forest's jobs in between; the two fits share the cached training rows.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        forest_job = pool.submit(fit_random_forest, data, forest)
        boosted_job = pool.submit(fit_boosted_trees, data, boosting)
        return forest_job.result(), boosted_job.result()


def class_one_probability(model: PipelineModel, rows: DataFrame, out: str = "score") -> DataFrame:
    """Rows with the model's class-1 probability; model columns are dropped again."""
    scored = model.transform(rows)
    helpers = ["features", "rawPrediction", "probability", "prediction"] + [scaled_name(c) for c in MODEL_FEATURES]
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).drop(*helpers)


def validation_metrics(model: PipelineModel, data: TrainingData) -> dict[str, float]:
    scored = class_one_probability(model, data.validation).select(
        F.col("failure").alias("label"), "score", (F.col("score") > F.lit(LABEL_THRESHOLD)).cast("int").alias("predicted")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        m = classification_metrics(scored).first()
        auc = roc_auc(scored).first()
    finally:
        scored.unpersist()
    return {
        "accuracy": m["accuracy"], "precision": m["precision"], "recall": m["recall"], "f1": m["f1"],
        "roc_auc": auc["auc"] if auc else None,
    }


RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("train_units", T.LongType(), False),
        T.StructField("validation_units", T.LongType(), False),
        T.StructField("accuracy", T.DoubleType(), True),
        T.StructField("precision", T.DoubleType(), True),
        T.StructField("recall", T.DoubleType(), True),
        T.StructField("f1", T.DoubleType(), True),
        T.StructField("roc_auc", T.DoubleType(), True),
        T.StructField("selected", T.BooleanType(), False),
        T.StructField("params", T.MapType(T.StringType(), T.StringType()), True),
    ]
)

# Tie order when validation F1 is equal.
SELECTION_PRIORITY = [BOOSTED_TREES, RANDOM_FOREST]


def pick_winner(f1_by_model: dict[str, float]) -> str:
    def key(name):
        prio = SELECTION_PRIORITY.index(name) if name in SELECTION_PRIORITY else len(SELECTION_PRIORITY)
        return (-(f1_by_model[name] or 0.0), prio, name.encode())

    return sorted(f1_by_model, key=key)[0]


def train_and_publish(
    history: DataFrame,
    root: str | None = None,
    forest: ForestParams = ForestParams(),
    boosting: BoostingParams = BoostingParams(),
    validation: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """The whole training job; returns one row of validation metrics per model.

    Saves both fitted pipelines as bundles, appends the run rows to the run table, and moves the
    current-model pointer to the winner last.
    """
    spark = history.sparkSession
    root = registry.registry_root(spark, root)
    data = prepare_training_data(history, validation, seed)
    try:
        forest_model, boosted_model = fit_both(data, forest, boosting)
        fitted = {
            RANDOM_FOREST: (forest_model, {"trees": forest.trees, "max_depth": forest.max_depth, "seed": forest.seed}),
            BOOSTED_TREES: (boosted_model, {"rounds": boosting.rounds, "max_depth": boosting.max_depth, "step": boosting.step, "seed": boosting.seed}),
        }
        metrics = {name: validation_metrics(m, data) for name, (m, _) in fitted.items()}
    finally:
        data.release()
    winner = pick_winner({k: v["f1"] for k, v in metrics.items()})
    run_id = registry.new_version("run")
    rows, versions = [], {}
    for name, (model, params) in fitted.items():
        version = registry.new_version(name)
        versions[name] = version
        registry.save_bundle(spark, root, version, name, model, list(MODEL_FEATURES), metrics[name],
                             {**params, "train_rows": data.train_rows, "dropped_rows": data.dropped_rows})
        m = metrics[name]
        rows.append((run_id, name, version, data.train_units, data.validation_units, m["accuracy"], m["precision"],
                     m["recall"], m["f1"], m["roc_auc"], name == winner, {k: str(v) for k, v in params.items()}))
    runs = spark.createDataFrame(rows, RUN_SCHEMA)
    registry.append_runs(spark, root, runs)
    registry.publish(spark, root, versions[winner])
    return runs


def train_single(history: DataFrame, model: str, root: str | None = None, forest: ForestParams = ForestParams(),
                 boosting: BoostingParams = BoostingParams()) -> tuple[dict, TrainingData, str]:
    """Fit one model, save it as a bundle (not published) and return its validation metrics."""
    spark = history.sparkSession
    root = registry.registry_root(spark, root)
    data = prepare_training_data(history)
    try:
        if model == RANDOM_FOREST:
            fitted, params = fit_random_forest(data, forest), {"trees": forest.trees, "max_depth": forest.max_depth}
        else:
            fitted, params = fit_boosted_trees(data, boosting), {"rounds": boosting.rounds, "max_depth": boosting.max_depth}
        metrics = validation_metrics(fitted, data)
    finally:
        data.release()
    version = registry.new_version(model)
    registry.save_bundle(spark, root, version, model, fitted, list(MODEL_FEATURES), metrics, params)
    return metrics, data, version


__all__ = [
    "ForestParams", "BoostingParams", "labelled_features", "tagged_features", "training_rows", "prepare_training_data",
    "fit_random_forest", "fit_boosted_trees", "class_one_probability", "train_and_publish", "train_single",
    "pick_winner",
]
