"""Calibrated probabilities against pooling of adjacent steps done by hand."""

import random

import pytest

from fleethealth.operators.calibration import risk_calibration


def pooled(steps):
    """Merge neighbours whose failure rate falls, until none does; ``steps`` has (step, readings, failures)."""
    blocks = []
    for step, readings, failures in steps:
        blocks.append([[step], readings, failures])
        while len(blocks) > 1 and blocks[-2][2] / blocks[-2][1] >= blocks[-1][2] / blocks[-1][1]:
            members, readings, failures = blocks.pop()
            blocks[-1] = [blocks[-1][0] + members, blocks[-1][1] + readings, blocks[-1][2] + failures]
    return {step: failures / readings for members, readings, failures in blocks for step in members}


def test_rates_never_fall_with_the_score(spark):
    rng = random.Random(8)
    rows = [(g, rng.randrange(101) / 100, rng.randrange(2)) for g in ("a", "b", None) for _ in range(400)]
    odd = [("a", None, 1), ("a", 0.5, None), ("a", 1.5, 1), ("a", float("nan"), 1), ("c", 1.0, 1)]
    got = risk_calibration(spark.createDataFrame(rows + odd, "unit string, score double, label int"), ["unit"], steps=20).collect()
    for group in ("a", "b", "c", None):
        counts = {}
        for _, score, label in [r for r in rows + odd[4:] if r[0] == group]:
            step = min(int(score * 20) + 1, 20)
            n, failed = counts.get(step, (0, 0))
            counts[step] = n + 1, failed + label
        expected = pooled([(step, *counts[step]) for step in sorted(counts)])
        found = {r.step: r for r in got if r.unit == group}
        assert {step: (r.readings, r.failures) for step, r in found.items()} == counts
        assert {step: r.calibrated for step, r in found.items()} == pytest.approx(expected)


def test_no_readings_give_no_curve(spark):
    none = spark.createDataFrame([], "score double, label int")
    assert risk_calibration(none).count() == 0
