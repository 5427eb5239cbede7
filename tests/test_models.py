"""Model invariants: held-out quality, probability range, persistence and fallback scoring."""

import pytest

from fleethealth.modeling import registry
from fleethealth.modeling import training as TR
from fleethealth.schemas import MODEL_FEATURES
from fleethealth.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("registry"))
    runs = TR.train_and_publish(read_table(spark, sf001, "run_history"), root=root).collect()
    return root, runs


def test_both_models_meet_quality_and_one_is_selected(trained):
    _, runs = trained
    assert {r.model for r in runs} == {"random_forest", "boosted_trees"}
    assert sum(r.selected for r in runs) == 1
    for r in runs:
        assert r.roc_auc >= 0.9
        assert 0.0 <= r.f1 <= 1.0
    best = max(runs, key=lambda r: (r.f1, r.model == "boosted_trees"))
    assert best.selected


def test_split_keeps_units_whole(spark, sf001):
    data = TR.prepare_training_data(read_table(spark, sf001, "run_history"))
    try:
        train_units = {(r.dataset, r.unit_number) for r in data.train.select("dataset", "unit_number").distinct().collect()}
        val_units = {(r.dataset, r.unit_number) for r in data.validation.select("dataset", "unit_number").distinct().collect()}
        assert train_units.isdisjoint(val_units)
        assert "rul" not in data.train.columns
    finally:
        data.release()


def test_training_partitions_follow_the_history(spark, sf0001, monkeypatch):
    history = read_table(spark, sf0001, "run_history")
    assert TR.training_partitions(history) == TR.TRAINING_PARTITIONS
    monkeypatch.setattr(TR, "PARTITION_ROWS", 20)
    data = TR.prepare_training_data(history)
    try:
        assert data.train.rdd.getNumPartitions() == -(-history.count() // 20) > TR.TRAINING_PARTITIONS
    finally:
        data.release()
