"""Streams against brute-force and batch results, across micro-batches, restarts and replays."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from fleethealth.operators.alerts import resolve_alerts
from fleethealth.operators.health import machine_health_summary, open_alert_counts
from fleethealth.schemas import MODEL_SENSORS, TELEMETRY_SCHEMA
from fleethealth.streaming import features as SF
from fleethealth.streaming import scoring as SS
from fleethealth.streaming import summaries as SM
from fleethealth.sources.tables import read_table
from oracle import compare

T0 = dt.datetime(2026, 2, 1)


def _readings(seed=5):
    """Made-up readings of three units in arrival order, with a late reading, a copy and a NULL cycle."""
    rng = random.Random(seed)
    rows, rid, t = [], 0, T0
    cycles = {1: 0, 2: 0, 3: 0}
    for _ in range(90):
        unit = rng.choice([1, 2, 3])
        cycles[unit] += 1
        rid += 1
        t += dt.timedelta(minutes=rng.randint(1, 30))
        values = [None if rng.random() < 0.05 else rng.uniform(0, 10) for _ in MODEL_SENSORS]
        rows.append((rid, t, unit, cycles[unit], values))
    # a reading that arrives after a later cycle of its unit
    rows.append((rid + 1, t + dt.timedelta(hours=1), 1, 2, [1.0] * len(MODEL_SENSORS)))
    rows.append(rows[10])  # a replayed copy
    rows.append((rid + 2, t + dt.timedelta(hours=2), 2, None, [1.0] * len(MODEL_SENSORS)))
    return rows


def _to_df(spark, rows):
    full = []
    for rid, ts, unit, cycle, values in rows:
        rec = {c: None for c in TELEMETRY_SCHEMA.fieldNames()}
        rec.update(id=rid, timestamp=ts, unit_number=unit, time_in_cycles=cycle, op_setting_1=0.1, op_setting_2=0.2)
        rec.update(dict(zip(MODEL_SENSORS, values)))
        full.append(tuple(rec[c] for c in TELEMETRY_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, TELEMETRY_SCHEMA)


def _brute_force(rows):
    out, state = {}, {}
    for rid, ts, unit, cycle, values in sorted(rows, key=lambda r: (r[1], r[0])):
        if rid in out or cycle is None:
            continue
        last, frame = state.get(unit, (None, []))
        if last is not None and cycle <= last:
            out[rid] = (True, None)
            continue
        frame = (frame + [values])[-5:]
        feats = []
        for j in range(len(MODEL_SENSORS)):
            vals = [r[j] for r in frame if r[j] is not None]
            mean = sum(vals) / len(vals) if vals else None
            std = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) if len(vals) >= 2 else 0.0
            feats += [mean, std]
        out[rid] = (False, feats)
        state[unit] = (cycle, frame[-4:])
    return out


def _write_pieces(spark, df, path, pieces):
    ordered = df.orderBy("timestamp", "id").collect()
    size = math.ceil(len(ordered) / pieces)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for i in range(pieces):
        part = ordered[i * size:(i + 1) * size]
        target = f"{path}/piece={i:03d}"
        spark.createDataFrame(part, TELEMETRY_SCHEMA).coalesce(1).write.parquet(target)
        p = jvm.org.apache.hadoop.fs.Path(target)
        fs = p.getFileSystem(conf)
        for status in fs.listStatus(p):
            fs.setTimes(status.getPath(), 1_700_000_000_000 + i * 60_000, -1)
    return f"{path}/piece=*"


def _check(rows, got):
    expected = _brute_force(rows)
    assert len(got) == len(expected)
    for r in got:
        late, feats = expected[r.id]
        assert r.late == late
        if late:
            assert r.sensor_2_roll_mean_5 is None
            continue
        for j, s in enumerate(MODEL_SENSORS):
            m, sd = feats[2 * j], feats[2 * j + 1]
            gm, gs = r[f"{s}_roll_mean_5"], r[f"{s}_roll_std_5"]
            assert (gm is None) == (m is None)
            if m is not None:
                assert gm == pytest.approx(m, abs=1e-9)
            assert gs == pytest.approx(sd, abs=1e-9)


def test_score_batch_replay_is_idempotent(spark, scratch):
    rows = _readings()
    feats = spark.createDataFrame(
        [(r[0], r[2], r[3] or 1, r[1], False) for r in rows[:40]],
        "id long, unit_number int, time_in_cycles int, timestamp timestamp_ntz, late boolean",
    )
    for c in SF.output_schema().fieldNames():
        if c not in feats.columns:
            feats = feats.withColumn(c, F.lit(1.0))
    for _ in range(2):
        SS.score_batch(feats, 0, f"{scratch}/sink", registry_root=f"{scratch}/no-registry")
    preds = SS.streamed_predictions(spark, f"{scratch}/sink")
    assert preds.count() == 40 and preds.select("telemetry_id").distinct().count() == 40
    assert preds.filter(F.col("model_version") != "fallback").count() == 0


def _streamed(spark, job, tables, scratch):
    """The last summary of ``job`` over tables whose rows come in mixed order, in three files each."""
    sources = {}
    for name, df in tables.items():
        sources[name] = f"{scratch}/src/{name}"
        df.repartition(3).write.parquet(sources[name])
    job(spark, sources, f"{scratch}/sink", f"{scratch}/cp").awaitTermination()
    return SM.current_summary(spark, f"{scratch}/sink")


def test_stream_alert_counts_equal_batch(spark, sf0001, scratch):
    alerts, actions = read_table(spark, sf0001, "alerts"), read_table(spark, sf0001, "alert_resolutions")
    got = _streamed(spark, SM.stream_open_alert_counts, {"alerts": alerts, "alert_resolutions": actions}, scratch)
    assert compare(got, open_alert_counts(resolve_alerts(alerts, actions)).toPandas()) == []


def test_stream_health_equals_batch(spark, sf0001, scratch):
    tables = {name: read_table(spark, sf0001, name) for name in ("telemetry_logs", "prediction_logs", "alerts")}
    got = _streamed(spark, SM.stream_machine_health, tables, scratch)
    expected = machine_health_summary(*tables.values())
    assert compare(got, expected.toPandas(), tol=1e-9) == []


def test_scoring_picks_up_a_model_published_between_batches(spark, sf0001, scratch):
    from fleethealth.modeling import registry
    from fleethealth.modeling import training as TR
    from fleethealth.operators.features import feature_matrix

    root = f"{scratch}/registry"
    feats = feature_matrix(read_table(spark, sf0001, "telemetry_logs"), dedup=True).withColumn("late", F.lit(False))
    feats = feats.join(read_table(spark, sf0001, "telemetry_logs").select("id", "timestamp").dropDuplicates(["id"]), "id")
    SS.score_batch(feats, 0, f"{scratch}/sink", registry_root=root)
    data = TR.prepare_training_data(read_table(spark, sf0001, "run_history"))
    try:
        model = TR.fit_random_forest(data, TR.ForestParams(trees=3, max_depth=3))
    finally:
        data.release()
    registry.save_bundle(spark, root, "rf-test", "random_forest", model, list(TR.MODEL_FEATURES), {}, {})
    registry.publish(spark, root, "rf-test")
    SS.score_batch(feats, 1, f"{scratch}/sink", registry_root=root)
    by_batch = {
        (r.batch_id, r.model_version)
        for r in spark.read.parquet(f"{scratch}/sink/predictions").select("batch_id", "model_version").distinct().collect()
    }
    assert (0, "fallback") in by_batch and (1, "rf-test") in by_batch
    assert not any(b == 0 and v == "rf-test" for b, v in by_batch)


def _feed_batch(spark, rows):
    """Made-up feed messages: (message_id, minutes after T0, payload)."""
    from fleethealth.schemas import FEED_SCHEMA

    return spark.createDataFrame(
        [(m, T0 + dt.timedelta(minutes=t), "gw-1", p) for m, t, p in rows], FEED_SCHEMA
    )


def _payload(unit, cycle):
    return f'{{"unit_number": {unit}, "time_in_cycles": {cycle}, "sensor_2": {640 + cycle / 10}}}'
