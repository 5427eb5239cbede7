"""Sources: JSON feed parsing, CSV ingestion round trips and appends to the logs."""

import datetime as dt

from pyspark.sql import functions as F

from fleethealth.schemas import HISTORY_COLUMNS
from fleethealth.sources import files as FL

GOOD = '{"unit_number": 3, "time_in_cycles": 12, "op_setting_1": 0.5, "sensor_2": 641.2, "sensor_9": NaN}'
# Payloads below are made up for the test, each broken in one way.
FEED = [
    (1, GOOD),
    (2, '{"unit_number": 3,\n  "time_in_cycles": 13,\n  "sensor_2": 640.0, "extra": "' + "x" * 5000 + '"}'),
    (3, ""),
    (4, "   "),
    (5, '{"unit_number": 3, "time_in_cycles": 14, "sens'),
    (6, '{"unit_number": 3, "sensor_2": 1.0}'),
    (7, '{"unit_number": 3, "time_in_cycles": null}'),
    (8, '{"unit_number": 3, "time_in_cycles": 15, "sensor_2": "641.2"}'),
    (9, '{"unit_number": "3", "time_in_cycles": 15}'),
    (10, '{"unit_number": 3, "time_in_cycles": 15, "sensor_2": "NaN"}'),
    (11, "[1, 2, 3]"),
    (12, '{"unit_number": 3, "time_in_cycles": 15.5}'),
    (13, None),
]
EXPECTED = {1: None, 2: None, 3: "empty", 4: "empty", 5: "malformed", 6: "missing_key", 7: "missing_key",
            8: "wrong_type", 9: "wrong_type", 10: "wrong_type", 11: "malformed", 12: "wrong_type", 13: "empty"}


def _feed(spark):
    t0 = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(m, t0, "gw", p) for m, p in FEED], "message_id long, received_at timestamp_ntz, gateway string, payload string")


def test_history_csv_round_trip(spark, sf0001, scratch):
    from fleethealth.sources.tables import read_table

    hist = read_table(spark, sf0001, "run_history").select(*HISTORY_COLUMNS)
    FL.write_csv_per_dataset(hist, f"{scratch}/csv")
    result = FL.read_history_csv(spark, f"{scratch}/csv", dataset_pattern=r"dataset=([^/]+)/")
    assert result.accepted.count() + result.quarantined.count() == hist.count()
    nan_free = hist.select(*[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c.startswith(("op_", "sensor_")) else F.col(c) for c in HISTORY_COLUMNS])
    assert result.accepted.exceptAll(nan_free).count() == 0
    assert nan_free.exceptAll(result.accepted).count() == 0


def test_history_csv_quarantines_rows_without_keys(spark, scratch):
    # a made-up two-line history file, one line lacking its cycle
    path = f"{scratch}/DS9.csv"
    cols = [c for c in HISTORY_COLUMNS if c != "dataset"]
    with open(path, "w") as fh:
        fh.write(",".join(cols) + "\n")
        fh.write(",".join(["1", "1"] + ["NaN"] + ["0.5"] * (len(cols) - 3)) + "\n")
        fh.write(",".join(["1", ""] + ["0.5"] * (len(cols) - 2)) + "\n")
    result = FL.read_history_csv(spark, path)
    rows = result.accepted.collect()
    assert len(rows) == 1 and rows[0].dataset == "DS9" and rows[0].op_setting_1 is None
    assert result.quarantined.count() == 1


def test_truth_violations(spark):
    truth = spark.createDataFrame([("DS1", 1, 5), ("DS1", 1, 6), ("DS1", 2, -1), ("DS2", 1, None)], "dataset string, unit_number int, rul int")
    problems = sorted((r.unit_number, r.dataset, r.problem) for r in FL.truth_violations(truth).collect())
    assert problems == [(1, "DS1", "duplicate_key"), (1, "DS1", "duplicate_key"), (1, "DS2", "null_rul"), (2, "DS1", "negative_rul")]
