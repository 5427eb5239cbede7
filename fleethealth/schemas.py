"""Column names, fixed schemas and the constants of the failure-risk model.

Every source is read with an explicit schema, so a malformed file fails loudly instead of
silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

UNIT = "unit_number"
CYCLE = "time_in_cycles"
DATASET = "dataset"

# Operating settings and the 21 sensor channels of a reading, in file order.
SETTINGS = ["op_setting_1", "op_setting_2", "op_setting_3"]
SENSORS = [f"sensor_{i}" for i in range(1, 22)]
READING_VALUES = SETTINGS + SENSORS

# The twelve sensors the failure model uses (sensors 1, 5, 6, 9, 10, 14, 16, 18 and 19 are left out).
MODEL_SENSORS = [
    "sensor_2", "sensor_3", "sensor_4", "sensor_7", "sensor_8", "sensor_11",
    "sensor_12", "sensor_13", "sensor_15", "sensor_17", "sensor_20", "sensor_21",
]
# The fifteen base features: cycle, settings 1 and 2, then the model sensors.
BASE_FEATURES = [CYCLE, "op_setting_1", "op_setting_2"] + MODEL_SENSORS

# Sensors drawn on the trend charts.
CHART_SENSORS = ["sensor_2", "sensor_4", "sensor_11", "sensor_12"]

ROLL_SIZE = 5


def roll_mean_name(sensor: str, size: int = ROLL_SIZE) -> str:
    return f"{sensor}_roll_mean_{size}"


def roll_std_name(sensor: str, size: int = ROLL_SIZE) -> str:
    return f"{sensor}_roll_std_{size}"


def rolling_feature_names(sensors=MODEL_SENSORS, size: int = ROLL_SIZE) -> list[str]:
    """Rolling columns in model order: mean then deviation, sensor by sensor."""
    out = []
    for s in sensors:
        out += [roll_mean_name(s, size), roll_std_name(s, size)]
    return out


# The 39 model features in the order the model bundle records.
MODEL_FEATURES = BASE_FEATURES + rolling_feature_names()

# Risk thresholds (inclusive), the failure horizon and the dashboard constants.
WARNING_THRESHOLD = 0.35
CRITICAL_THRESHOLD = 0.70
LABEL_THRESHOLD = 0.5
FAILURE_HORIZON = 30
NOMINAL_LIFE = 300
SCHEDULED_CYCLES = 300
PERFORMANCE = 0.95
QUALITY = 0.99
FALLBACK_VERSION = "fallback"

NORMAL, WARNING, CRITICAL = "NORMAL", "WARNING", "CRITICAL"

# Column limits of the relational log schema.
MODEL_VERSION_MAX_LEN = 50
SEVERITY_MAX_LEN = 20


def _reading_fields() -> list[T.StructField]:
    return [T.StructField(c, T.DoubleType(), True) for c in READING_VALUES]


HISTORY_SCHEMA = T.StructType(
    [T.StructField(UNIT, T.IntegerType(), True), T.StructField(CYCLE, T.IntegerType(), True)]
    + _reading_fields()
)

TRUTH_CSV_SCHEMA = T.StructType(
    [T.StructField(UNIT, T.IntegerType(), True), T.StructField("rul", T.IntegerType(), True)]
)

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField(UNIT, T.IntegerType(), True),
        T.StructField(CYCLE, T.IntegerType(), True),
    ]
    + _reading_fields()
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("telemetry_id", T.LongType(), True),
        T.StructField(UNIT, T.IntegerType(), True),
        T.StructField("failure_probability", T.DoubleType(), True),
        T.StructField("predicted_label", T.IntegerType(), True),
        T.StructField("model_version", T.StringType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField(UNIT, T.IntegerType(), True),
        T.StructField("severity", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
        T.StructField("resolved", T.BooleanType(), True),
    ]
)

RESOLUTION_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.LongType(), True),
        T.StructField("resolved_at", T.TimestampNTZType(), True),
        T.StructField("action", T.StringType(), True),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("gateway", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

TELEMETRY_COLUMNS = [f.name for f in TELEMETRY_SCHEMA.fields]
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields] + [DATASET]
PREDICTION_COLUMNS = [f.name for f in PREDICTION_SCHEMA.fields]
ALERT_COLUMNS = [f.name for f in ALERT_SCHEMA.fields]
