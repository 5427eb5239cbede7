"""Feature drift of scored readings against training rows."""

import math

import numpy as np
import pandas as pd

from fleethealth.modeling import training as TR
from fleethealth.operators.drift import feature_drift
from fleethealth.operators.prepare import fit_standard_scaler
from fleethealth.plans import evaluation as pe
from fleethealth.schemas import MODEL_FEATURES
from fleethealth.sources.tables import read_table
from oracle import compare, duckdb_result

NAN = float("nan")


def _brute_force(scored: pd.DataFrame, training: pd.DataFrame, features):
    rows = []
    for (version, day), grp in scored.groupby(["model_version", "day"]):
        for i, c in enumerate(features, start=1):
            v = grp[c].dropna()
            t = training[c].dropna()
            mean = v.mean() if len(v) else None
            std = float(np.std(v, ddof=0)) if len(v) else None
            tm = t.mean() if len(t) else None
            ts = float(np.std(t, ddof=0)) if len(t) else None
            ok = ts is not None and ts > 0
            rows.append((version, day, i, c, len(v), mean, std, tm, ts,
                         (mean - tm) / ts if ok and mean is not None else None,
                         std / ts if ok and std is not None else None))
    return pd.DataFrame(rows, columns=["model_version", "day", "position", "feature", "values", "mean", "std",
                                       "train_mean", "train_std", "mean_shift", "spread_ratio"])


def test_feature_drift_matches_brute_force(spark):
    features = ["a", "b", "c"]
    # NaN and NULL both count as missing; "c" is constant in training, so its shift is undefined;
    # version v2 has a single row on one day and a group where "b" is never set.
    scored_rows = [
        ("v1", "2026-01-01", 1.0, 10.0, 5.0),
        ("v1", "2026-01-01", 3.0, NAN, 5.0),
        ("v1", "2026-01-01", 3.0, 12.0, None),
        ("v1", "2026-01-02", -4.0, 11.0, 6.0),
        ("v2", "2026-01-01", 2.0, None, 7.0),
        ("v2", "2026-01-02", 2.5, NAN, 7.5),
        ("v2", "2026-01-02", 2.5, None, 7.5),
    ]
    training_rows = [(0.0, 9.0, 5.0), (2.0, NAN, 5.0), (4.0, 13.0, 5.0), (None, 11.0, 5.0), (2.0, 11.0, None)]
    s = spark.createDataFrame(scored_rows, "model_version string, day string, a double, b double, c double")
    t = spark.createDataFrame(training_rows, "a double, b double, c double")
    assert s.filter("isnan(b)").count() == 2 and t.filter("isnan(b)").count() == 1
    scored = pd.DataFrame(scored_rows, columns=["model_version", "day", *features])
    training = pd.DataFrame(training_rows, columns=features)
    got = feature_drift(s, t, by=["model_version", "day"], features=features)
    expected = _brute_force(scored, training, features)
    assert compare(got, expected, tol=1e-12) == []
    constant = got.filter("feature = 'c'").collect()
    assert all(r.train_std == 0.0 and r.mean_shift is None and r.spread_ratio is None for r in constant)


def test_drift_training_side_is_the_stored_scaler(spark, sf001):
    history = read_table(spark, sf001, "run_history")
    data = TR.prepare_training_data(history)
    try:
        scaler = fit_standard_scaler(data.train, MODEL_FEATURES)
    finally:
        data.release()
    reference = {r.feature: r for r in pe.model_drift_report(spark, sf001).select(
        "feature", "train_mean", "train_std").distinct().collect()}
    assert set(reference) == set(MODEL_FEATURES)
    for c, (mean, std) in scaler.items():
        r = reference[c]
        assert math.isclose(r.train_mean, mean, rel_tol=1e-9, abs_tol=1e-9)
        # the scaler stores 1 for a zero deviation; the report keeps the measured deviation
        assert math.isclose(r.train_std if r.train_std else 1.0, std, rel_tol=1e-9, abs_tol=1e-9)


def _scored_side(df):
    return df.select("model_version", "day", "position", "feature", "values", "mean", "std")


def test_drift_scored_side_matches_sql(spark, sf001):
    got = _scored_side(pe.model_drift_report(spark, sf001))
    assert compare(got, duckdb_result(sf001, pe.SCORED_FEATURE_MOMENTS_SQL), tol=1e-7) == []


def test_drift_scored_side_matches_sql_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    got = _scored_side(pe.model_drift_report(spark, odd))
    assert compare(got, duckdb_result(odd, pe.SCORED_FEATURE_MOMENTS_SQL), tol=1e-7) == []
