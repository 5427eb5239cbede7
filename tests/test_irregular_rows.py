"""Rows that arrive late, twice, malformed or with unusual text, and jobs run on them again."""

import datetime as dt

import pytest

from fleethealth.functions import normalise_severity
from fleethealth.modeling import training as TR
from fleethealth.operators.alerts import alert_incidents, list_alerts
from fleethealth.operators.prepare import fit_standard_scaler
from fleethealth.schemas import ALERT_SCHEMA, FEED_SCHEMA, TELEMETRY_SCHEMA
from fleethealth.sources import files
from fleethealth.sources.tables import read_table

NOW = dt.datetime(2026, 3, 1)


def _telemetry(spark, rows):
    """Made-up readings given by id, minute, unit and cycle."""
    full = []
    for rid, minute, unit, cycle in rows:
        rec = dict.fromkeys(TELEMETRY_SCHEMA.fieldNames(), 1.0)
        rec |= {"id": rid, "timestamp": NOW + dt.timedelta(minutes=minute), "unit_number": unit, "time_in_cycles": cycle}
        full.append(tuple(rec[c] for c in TELEMETRY_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, TELEMETRY_SCHEMA)


def test_training_uses_or_reports_every_history_row(spark, sf001):
    history = read_table(spark, sf001, "run_history").filter("dataset = 'DS1' and unit_number <= 6")
    assert history.distinct().count() < history.count()
    data = TR.prepare_training_data(history)
    try:
        assert data.train.count() + data.validation.count() + data.dropped_rows == history.count()
        assert data.train.rdd.getNumPartitions() == TR.TRAINING_PARTITIONS
    finally:
        data.release()


def _feed(spark, payloads):
    return spark.createDataFrame([(k, NOW, "gw", p) for k, p in enumerate(payloads)], FEED_SCHEMA)


def test_severity_loses_all_surrounding_white_space(spark):
    df = spark.createDataFrame([("\t critical\n",), ("WARNING",)], "s string")
    assert [r[0] for r in df.select(normalise_severity("s")).collect()] == ["CRITICAL", "WARNING"]


def test_dataset_names_keep_their_text(spark, sf0001, scratch):
    names = ["DS 1", "a:b", "50%", "x+y"]
    rows = read_table(spark, sf0001, "run_history").limit(1).drop("dataset")
    tagged = rows.crossJoin(spark.createDataFrame([(n,) for n in names], "dataset string"))
    files.write_csv_per_dataset(tagged, f"{scratch}/csv")
    got = files.read_history_csv(spark, f"{scratch}/csv", dataset_pattern=r"dataset=([^/]+)/").accepted
    assert sorted(r.dataset for r in got.select("dataset").collect()) == sorted(names)


def test_alerts_far_in_the_future_are_ranked_in_the_jvm(spark):
    rows = [(k, dt.datetime(2500 - k, 1, 1), 1, "WARNING", "made up", False) for k in range(50)]
    ranked = list_alerts(spark.createDataFrame(rows, ALERT_SCHEMA).repartition(7))
    assert "InPandas" not in ranked._jdf.queryExecution().toString()
    assert [(r["rank"], r["id"]) for r in ranked.orderBy("rank").select("rank", "id").collect()] == [(k + 1, k) for k in range(50)]


def test_alerts_exactly_a_day_apart_are_one_incident(spark):
    micro = dt.timedelta(microseconds=1)
    times = [NOW, NOW + dt.timedelta(days=1), NOW + dt.timedelta(days=2) + micro]
    rows = [(k, t, 1, "WARNING", "made up", False) for k, t in enumerate(times)]
    none = spark.createDataFrame([], "alert_id long")
    got = sorted((r.started_at, r.alerts) for r in alert_incidents(spark.createDataFrame(rows, ALERT_SCHEMA).repartition(3), none).collect())
    assert got == [(times[0], 2), (times[2], 1)]
