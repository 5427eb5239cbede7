"""Hand-worked cases for labels, rolling frames, health, fleet measures, thresholds and metrics."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleethealth.functions import risk_status
from fleethealth.operators import features as FT
from fleethealth.operators import health as H
from fleethealth.operators import kpis as K
from fleethealth.operators import labels as L
from fleethealth.operators import prepare as P
from fleethealth.operators.frames import rolling_mean, rolling_std, trailing_frames
from fleethealth.schemas import ALERT_SCHEMA, PREDICTION_SCHEMA

T0 = dt.datetime(2026, 1, 1)


def test_labels_of_a_33_cycle_unit(spark):
    h = spark.createDataFrame([("DS1", 1, c) for c in range(1, 34)], "dataset string, unit_number int, time_in_cycles int")
    rows = L.failure_label(L.remaining_useful_life(h)).orderBy("time_in_cycles").collect()
    assert [r.rul for r in rows] == list(range(32, -1, -1))
    assert sum(r.failure for r in rows) == 31
    assert [r.failure for r in rows[:2]] == [0, 0]


def test_rul_from_truth_matches_last_cycle(spark):
    h = spark.createDataFrame([("DS1", 1, c) for c in range(1, 11)] + [("DS2", 1, 1)], "dataset string, unit_number int, time_in_cycles int")
    truth = spark.createDataFrame([("DS1", 1, 7)], "dataset string, unit_number int, rul int")
    rows = {(r.dataset, r.time_in_cycles): r.rul for r in L.rul_from_truth(h, truth).collect()}
    assert rows[("DS1", 10)] == 7 and rows[("DS1", 1)] == 16
    assert rows[("DS2", 1)] is None


GOLDEN_FRAMES = [
    # unit, values by cycle, means, deviations
    (1, [1, 2, 4, 8, 16, 32], [1, 1.5, 2.333333, 3.75, 6.2, 12.4], [0, 0.707107, 1.527525, 3.095696, 6.099180, 12.198361]),
    (2, [10, None, 14], [10, 10, 12], [0, 0, 2.828427]),
    (3, [None], [None], [0]),
]


@pytest.mark.parametrize("nan_for_null", [False, True])
@pytest.mark.parametrize("bucket_cycles", [1, 2, 4096])
def test_rolling_golden_cases(spark, nan_for_null, bucket_cycles):
    rows = []
    rid = 0
    for unit, values, _, _ in GOLDEN_FRAMES:
        for cycle, v in enumerate(values, start=1):
            rid += 1
            if v is None and nan_for_null:
                v = float("nan")
            rows.append((rid, unit, cycle, None if v is None else float(v)))
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "id long, unit_number int, time_in_cycles int, sensor_2 double")
    out = FT.rolling_features(df, sensors=["sensor_2"], bucket_cycles=bucket_cycles).collect()
    got = {(r.unit_number, r.time_in_cycles): (r.sensor_2_roll_mean_5, r.sensor_2_roll_std_5) for r in out}
    for unit, values, means, stds in GOLDEN_FRAMES:
        for cycle, (m, s) in enumerate(zip(means, stds), start=1):
            gm, gs = got[(unit, cycle)]
            assert (gm is None) == (m is None)
            if m is not None:
                assert gm == pytest.approx(m, abs=1e-6)
            assert gs == pytest.approx(s, abs=1e-6)


def test_trailing_frames_match_a_plain_window_with_gaps_and_copies(spark):
    """Bucketed frames equal one window per unit, whatever the bucket width, gaps and copies."""
    rng = random.Random(11)
    rows, rid = [], 0
    for unit in range(1, 6):
        cycle = 0
        for _ in range(rng.randint(1, 60)):
            cycle += rng.choice([1, 1, 1, 2, 5, 17])  # gaps of several buckets
            for _ in range(rng.choice([1, 1, 1, 2])):  # a cycle re-sent under a new id
                rid += 1
                v = rng.choice([None, rng.uniform(-5, 5), rng.uniform(-5, 5)])
                rows.append((rid, unit, cycle, v))
                if rng.random() < 0.1:
                    rows.append((rid, unit, cycle, v))  # exact replayed copy
    df = spark.createDataFrame(rows, "id long, unit_number int, time_in_cycles int, v double")
    w = Window.partitionBy("unit_number").orderBy("time_in_cycles", "id").rowsBetween(-4, 0)
    expected = {
        r.id: (r.m, r.s)
        for r in df.dropDuplicates(["id"]).select(
            "id", F.avg("v").over(w).alias("m"), F.coalesce(F.stddev_samp("v").over(w), F.lit(0.0)).alias("s")
        ).collect()
    }
    for width in (1, 3, 8, 64):
        got = trailing_frames(
            df, ["unit_number"], "time_in_cycles", "id", {"m": rolling_mean("v"), "s": rolling_std("v")},
            size=5, bucket_cycles=width, dedup=True,
        ).collect()
        assert len(got) == len(expected)
        for r in got:
            em, es = expected[r.id]
            assert (r.m is None) == (em is None)
            if em is not None:
                assert r.m == pytest.approx(em, abs=1e-9)
            assert r.s == pytest.approx(es, abs=1e-9)


def _health_inputs(spark):
    tel = spark.createDataFrame(
        [(1, T0, 1, 1), (2, T0, 1, 2), (3, T0, 1, 3), (4, T0, 2, 1), (5, T0, 2, 2), (6, T0, 3, 4), (6, T0, 3, 4)],
        "id long, timestamp timestamp_ntz, unit_number int, time_in_cycles int",
    )
    t = dt.timedelta
    preds = spark.createDataFrame(
        [
            (10, 1, 1, 0.2, 0, "v1", T0 + t(hours=1)),
            (11, 2, 1, 0.4, 0, "v1", T0 + t(hours=2)),
            (12, 3, 1, 0.9, 1, "v1", T0 + t(hours=2)),
            (13, 6, 3, 0.1, 0, "v1", T0 + t(hours=1)),
            (14, None, 3, 0.7, 1, "v1", T0 + t(hours=3)),
        ],
        PREDICTION_SCHEMA,
    )
    alerts = spark.createDataFrame(
        [
            (20, T0, 1, "WARNING", "m", False),
            (21, T0, 1, "CRITICAL", "m", False),
            (22, T0, 1, "WARNING", "m", True),
            (23, T0, 3, "CRITICAL", "m", False),
            (24, T0, 9, "CRITICAL", "m", False),
        ],
        ALERT_SCHEMA,
    )
    return tel, preds, alerts


def test_health_summary_golden(spark):
    s = {r.unit_number: r for r in H.machine_health_summary(*_health_inputs(spark)).collect()}
    assert set(s) == {1, 2, 3}
    u1, u2, u3 = s[1], s[2], s[3]
    assert (u1.total_cycles, u1.current_failure_probability, u1.open_alerts_count, u1.open_alerts_joined_rows) == (3, 0.9, 2, 6)
    assert u1.avg_failure_probability == pytest.approx(0.5)
    assert (u2.total_cycles, u2.avg_failure_probability, u2.current_failure_probability, u2.open_alerts_count, u2.open_alerts_joined_rows) == (2, None, None, 0, 0)
    assert (u3.total_cycles, u3.current_failure_probability, u3.open_alerts_count, u3.open_alerts_joined_rows) == (4, 0.7, 1, 1)
    assert u3.avg_failure_probability == pytest.approx(0.1)


def _summary(spark, rows):
    return spark.createDataFrame(rows, "unit_number int, total_cycles int, current_failure_probability double, open_alerts_count long")


def test_kpis_golden(spark):
    three = _summary(spark, [(1, 3, 0.9, 2), (2, 2, None, 0), (3, 4, 0.7, 1)])
    r = K.fleet_stats(three).first()
    assert r.health_index == pytest.approx(33.333333, abs=1e-5)
    assert r.mtbf == pytest.approx(4.5)
    assert r.availability == pytest.approx(0.01)
    assert r.oee == pytest.approx(0.9405)
    assert (r.units, r.normal_units, r.warning_units, r.critical_units, r.open_alerts) == (3, 1, 0, 2, 3)
    one = K.fleet_stats(_summary(spark, [(1, 360, 0.1, 0)])).first()
    assert (one.health_index, one.mtbf) == (100.0, 360.0)
    assert one.availability == pytest.approx(1.2) and one.oee == pytest.approx(112.86)
    empty = K.fleet_stats(_summary(spark, [])).first()
    assert (empty.health_index, empty.mtbf, empty.availability, empty.oee) == (100.0, None, None, None)
    one_of_three = K.system_health_index(_summary(spark, [(1, 1, 0.8, 0), (2, 1, 0.1, 0), (3, 1, None, 0)])).first()
    assert one_of_three.health_index == pytest.approx(66.666667, abs=1e-5)
    assert K.availability_rate(_summary(spark, [(1, 360, 0.1, 0)]), scheduled=0).first().availability == 0.0


def test_thresholds(spark):
    df = spark.createDataFrame([(None,), (0.3499,), (0.35,), (0.6999,), (0.70,), (1.0,)], "p double")
    got = [r.s for r in df.select(risk_status("p").alias("s")).collect()]
    assert got == ["NORMAL", "NORMAL", "WARNING", "WARNING", "CRITICAL", "CRITICAL"]


def _scored(spark):
    rows = [(1, 0.9), (1, 0.6), (1, 0.5), (0, 0.7), (0, 0.6), (0, 0.2), (0, 0.1), (0, 0.1)]
    return spark.createDataFrame(rows, "label int, score double").withColumn("predicted", (F.col("score") > 0.5).cast("int"))


def test_scaling_golden(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = P.fit_standard_scaler(df, ["a", "b"])
    row = P.scale_columns(spark.createDataFrame([(3.0, 7.0)], "a double, b double"), stats).first()
    assert row.a == pytest.approx(1.224745, abs=1e-6)
    assert row.b == pytest.approx(2.0)


@pytest.mark.parametrize("units,held", [(100, 20), (11, 3)])
def test_split_sizes(spark, units, held):
    df = spark.createDataFrame([("DS1", u) for u in range(1, units + 1)], "dataset string, unit_number int")
    sides = P.split_by_unit(df).collect()
    assert len(sides) == units
    assert sum(r.side == "validation" for r in sides) == held
    again = {(r.dataset, r.unit_number): r.side for r in P.split_by_unit(df.repartition(5)).collect()}
    assert again == {(r.dataset, r.unit_number): r.side for r in sides}


def test_percentile_disc_is_lower_median(spark):
    from fleethealth.operators.alerts import alert_resolution_times

    alerts = spark.createDataFrame(
        [(i, T0, 1, " warning ", "m", False) for i in range(1, 5)], ALERT_SCHEMA
    )
    res = spark.createDataFrame(
        [(i, T0 + dt.timedelta(hours=h), "resolve") for i, h in [(1, 1), (2, 2), (3, 3), (4, 10), (4, 20), (99, 1)]],
        "alert_id long, resolved_at timestamp_ntz, action string",
    )
    r = alert_resolution_times(alerts, res).first()
    assert (r.severity, r.resolved_alerts, r.median_hours) == ("WARNING", 4, 2.0)
    assert r.mean_hours == pytest.approx(4.0)
    assert not math.isnan(r.mean_hours)
