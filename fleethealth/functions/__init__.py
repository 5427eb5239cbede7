"""Column expressions shared by the operators; all are JVM built-ins."""

from fleethealth.functions.columns import (
    fallback_probability,
    nan_to_null,
    normalise_severity,
    predicted_label,
    risk_status,
    severity_or_null,
    alert_message,
    safe_ratio,
)

__all__ = [
    "fallback_probability",
    "nan_to_null",
    "normalise_severity",
    "predicted_label",
    "risk_status",
    "severity_or_null",
    "alert_message",
    "safe_ratio",
]
