"""Onsets of sensor drift against sums kept reading by reading."""

import numpy as np
import pytest

from fleethealth.operators import onset
from fleethealth.operators.onset import drift_onset
from fleethealth.schemas import MODEL_SENSORS
from fleethealth.sources.tables import read_table


def _pointed(rows):
    rows = rows.replace([np.inf, -np.inf], np.nan).dropna(subset=["op_setting_1", "op_setting_3"])
    away = lambda v: np.sign(v) * np.floor(np.abs(v) + 0.5) + 0.0
    return rows.assign(p=away(rows["op_setting_1"]), q=away(rows["op_setting_3"]))


def _expected(telemetry, history):
    level = {}
    for point, rows in _pointed(history[history["time_in_cycles"] <= 50]).groupby(["p", "q"]):
        for s in MODEL_SENSORS:
            values = rows[s].dropna()
            if values.nunique() > 1:
                level[point, s] = values.mean(), values.std(ddof=0)
    found = set()
    telemetry = telemetry.dropna(subset=["time_in_cycles"]).drop_duplicates("id")
    for unit, rows in _pointed(telemetry).sort_values(["time_in_cycles", "id"]).groupby("unit_number"):
        for s in MODEL_SENSORS:
            sums, opened = {"up": 0.0, "down": 0.0}, {}
            for p, q, cycle, value in rows[["p", "q", "time_in_cycles", s]].itertuples(index=False):
                if np.isnan(value) or ((p, q), s) not in level:
                    continue
                mean, std = level[(p, q), s]
                for direction, sign in (("up", 1), ("down", -1)):
                    if sums[direction] == 0:
                        opened[direction] = int(cycle)
                    sums[direction] = max(0.0, sums[direction] + sign * (value - mean) / std - 0.5)
                over = [d for d in sums if sums[d] > 8]
                if over:
                    found.add((unit, int(s.removeprefix("sensor_")), over[0], opened[over[0]], int(cycle)))
                    break
    return found


@pytest.mark.parametrize("folder,bucket_cycles", [("sf0.001", 4096), ("sf0.001", 7), ("odd", 50)])
def test_drift_onset_does_not_depend_on_the_buckets(spark, data_root, folder, bucket_cycles):
    telemetry, history = (read_table(spark, f"{data_root}/{folder}", name) for name in ("telemetry_logs", "run_history"))
    got = drift_onset(telemetry, history, bucket_cycles=bucket_cycles).collect()
    expected = _expected(telemetry.toPandas(), history.toPandas())
    assert len(got) == len(expected) > 0 and {tuple(r) for r in got} == expected


def test_drift_onset_goes_through_many_units_at_once(spark, sf0001, monkeypatch):
    telemetry, history = (read_table(spark, sf0001, name) for name in ("telemetry_logs", "run_history"))
    together = {tuple(r) for r in drift_onset(telemetry, history, bucket_cycles=40).collect()}
    monkeypatch.setattr(onset, "_ROWS_AT_ONCE", 50)
    apart = {tuple(r) for r in drift_onset(telemetry, history, bucket_cycles=40).collect()}
    assert len(together) > 0 and together == apart
