"""Jobs that measure risk scores: the fallback rule against history labels, and deployed-model monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth import session
from fleethealth.functions import fallback_probability, predicted_label
from fleethealth.modeling.training import training_rows
from fleethealth.operators import evaluation as E
from fleethealth.operators.calibration import risk_calibration
from fleethealth.operators.drift import feature_drift
from fleethealth.operators.features import feature_matrix
from fleethealth.plans.features import FEATURE_MATRIX_SQL
from fleethealth.operators import labels as L
from fleethealth.operators import reports as R
from fleethealth.schemas import CYCLE, DATASET, MODEL_FEATURES
from fleethealth.sources.tables import read_table


def fallback_scored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row with its failure label and the fallback cycle-count score and prediction."""
    session.configure(spark)
    h = read_table(spark, tables_dir, "run_history")
    labelled = L.failure_label(L.remaining_useful_life(h), out="label")
    score = fallback_probability(CYCLE)
    return labelled.select(DATASET, "label", score.alias("score"), predicted_label(score).alias("predicted"))


_SCORED_SQL = """
(SELECT dataset,
   CASE WHEN max(time_in_cycles) OVER (PARTITION BY dataset, unit_number) - time_in_cycles <= 30 THEN 1 ELSE 0 END AS label,
   least(1.0, CAST(time_in_cycles AS DOUBLE) / 300) AS score
 FROM run_history)
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the fallback cycle rule against history failure labels, per dataset."""
    return E.confusion_matrix(fallback_scored_history(spark, tables_dir), [DATASET])


CONFUSION_MATRIX_SQL = f"""
SELECT dataset, CAST(count(*) FILTER (WHERE label = 1 AND score > 0.5) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE label = 0 AND score > 0.5) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE label = 1 AND NOT score > 0.5) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE label = 0 AND NOT score > 0.5) AS BIGINT) AS tn
FROM {_SCORED_SQL} s GROUP BY dataset
"""


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 of the fallback rule, per dataset."""
    return E.classification_metrics(fallback_scored_history(spark, tables_dir), [DATASET])


CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL}),
m AS (SELECT dataset, tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall FROM c)
SELECT dataset, CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) END AS accuracy,
  precision, recall, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the fallback score against history failure labels, per dataset."""
    return E.roc_auc(fallback_scored_history(spark, tables_dir), [DATASET])


ROC_AUC_SQL = f"""
WITH s AS {_SCORED_SQL},
c AS (SELECT dataset, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY dataset, score),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY dataset ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT dataset, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
  ELSE CAST(sum(pos * (below + 0.5 * neg)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM r GROUP BY dataset
"""


def fallback_risk_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often machines with each fallback score really failed within the horizon, per dataset."""
    return risk_calibration(fallback_scored_history(spark, tables_dir), [DATASET])


FALLBACK_RISK_CALIBRATION_SQL = f"""
WITH s AS (SELECT dataset, least(CAST(floor(score * 50) AS INTEGER) + 1, 50) AS step, count(*) AS readings,
    CAST(sum(label) AS BIGINT) AS failures, avg(score) AS mean_score FROM {_SCORED_SQL} GROUP BY 1, 2),
stretches AS (SELECT a.dataset, a.step AS first, z.step AS last, sum(m.failures) / sum(m.readings) AS rate
  FROM s a JOIN s z ON a.dataset = z.dataset AND a.step <= z.step JOIN s m ON m.dataset = a.dataset AND m.step BETWEEN a.step AND z.step GROUP BY 1, 2, 3),
lowest AS (SELECT s.dataset, s.step, first, min(rate) AS rate FROM s JOIN stretches t ON s.dataset = t.dataset AND s.step BETWEEN first AND last GROUP BY 1, 2, 3)
SELECT s.dataset, s.step, CAST(s.step - 1 AS DOUBLE) / 50 AS lower, CAST(s.step AS DOUBLE) / 50 AS upper, readings, failures, mean_score,
  failures / readings AS failure_rate, max(rate) AS calibrated
FROM s JOIN lowest l ON s.dataset = l.dataset AND s.step = l.step GROUP BY ALL
"""


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, "prediction_logs")


def probability_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged failure probabilities in ten equal bins over [0, 1], empty bins included."""
    return E.probability_histogram(_predictions(spark, tables_dir))


PROBABILITY_HISTOGRAM_SQL = """
WITH b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)),
c AS (SELECT least(CAST(floor(failure_probability * 10) AS INTEGER) + 1, 10) AS bin, count(*) AS n
      FROM prediction_logs WHERE failure_probability IS NOT NULL GROUP BY 1)
SELECT b.bin, CAST(b.bin - 1 AS DOUBLE) / 10 AS lower, CAST(b.bin AS DOUBLE) / 10 AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS predictions
FROM b LEFT JOIN c ON b.bin = c.bin
"""


def approx_probability_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of risk per model version."""
    return E.approx_quantiles(_predictions(spark, tables_dir), "failure_probability", ["model_version"])


def model_monitoring_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, units, mean risk, positive rate and alert-level counts per model version."""
    return R.model_monitoring(_predictions(spark, tables_dir))


MODEL_MONITORING_REPORT_SQL = """
SELECT model_version, CAST(count(*) AS BIGINT) AS predictions, CAST(count(DISTINCT unit_number) AS BIGINT) AS units,
  avg(failure_probability) AS mean_probability, avg(CASE WHEN predicted_label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate,
  CAST(count(*) FILTER (WHERE failure_probability >= 0.35 AND failure_probability < 0.7) AS BIGINT) AS warning_count,
  CAST(count(*) FILTER (WHERE failure_probability >= 0.7) AS BIGINT) AS critical_count,
  min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM prediction_logs GROUP BY model_version
"""


def model_version_daily_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume, mean risk and critical share per model version, to watch drift."""
    return R.model_version_daily_risk(_predictions(spark, tables_dir))


MODEL_VERSION_DAILY_RISK_SQL = """
SELECT CAST(timestamp AS DATE) AS day, model_version, CAST(count(*) AS BIGINT) AS predictions,
  avg(failure_probability) AS mean_probability, avg(CASE WHEN failure_probability >= 0.7 THEN 1.0 ELSE 0.0 END) AS critical_share
FROM prediction_logs GROUP BY 1, 2
"""


def approx_daily_active_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per day (exact) and distinct reporting units per day (estimated)."""
    session.configure(spark)
    return R.daily_active_units(read_table(spark, tables_dir, "telemetry_logs"))


def model_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model version and day, how far each of the 39 model features of the scored readings
    has moved from the training rows, in training deviations.

    The scored readings are the logged readings each prediction names, with the features the
    scorer builds from the telemetry log. The training side is what the training job fits on:
    the complete feature rows of the run-to-failure units it keeps for training, so the figures
    are those of the scaler stored with a model trained on these histories.
    """
    session.configure(spark)
    telemetry = read_table(spark, tables_dir, "telemetry_logs")
    predictions = read_table(spark, tables_dir, "prediction_logs")
    history = read_table(spark, tables_dir, "run_history")
    features = feature_matrix(telemetry, dedup=True)
    scored = predictions.filter(F.col("telemetry_id").isNotNull()).select(
        "model_version", F.to_date("timestamp").alias("day"), F.col("telemetry_id").alias("id")
    ).join(features, "id", "inner")
    return feature_drift(scored, training_rows(history))


# The scored side of the drift report: per model version, day and feature, the count, mean and
# population deviation of the features of the readings the predictions name.
SCORED_FEATURE_MOMENTS_SQL = f"""
WITH f AS ({FEATURE_MATRIX_SQL}),
s AS (SELECT p.model_version, CAST(p.timestamp AS DATE) AS day, f.* FROM prediction_logs p JOIN f ON f.id = p.telemetry_id)
""" + "\nUNION ALL\n".join(
    f"SELECT model_version, day, {i} AS position, '{c}' AS feature, CAST(count({c}) AS BIGINT) AS \"values\", "
    f"avg({c}) AS mean, stddev_pop({c}) AS std FROM s GROUP BY model_version, day"
    for i, c in enumerate(MODEL_FEATURES, start=1)
)


def model_version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair of model versions compared on the readings that both have scored."""
    session.configure(spark)
    return R.model_version_comparison(read_table(spark, tables_dir, "prediction_logs"))


MODEL_VERSION_COMPARISON_SQL = """
WITH n AS (SELECT *, CASE WHEN failure_probability >= 0.7 THEN 2 WHEN failure_probability >= 0.35 THEN 1 ELSE 0 END AS level
           FROM prediction_logs WHERE telemetry_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY telemetry_id, model_version ORDER BY timestamp DESC, id DESC) = 1)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS readings, avg(a.failure_probability) AS mean_a,
  avg(b.failure_probability) AS mean_b, avg(abs(a.failure_probability - b.failure_probability)) AS mean_absolute_difference,
  count(*) FILTER (WHERE a.predicted_label <> b.predicted_label) AS label_changes, count(*) FILTER (WHERE a.level <> b.level) AS level_changes
FROM n a JOIN n b ON a.telemetry_id = b.telemetry_id AND a.model_version < b.model_version GROUP BY ALL
"""
