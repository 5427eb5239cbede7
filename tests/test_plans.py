"""Physical plans: no Python in batch jobs, one exchange feeding the rolling windows, no reading-alert join."""

import pytest

from fleethealth import session
from fleethealth.plans import alerts as pa
from fleethealth.plans import health as ph


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    session.configure(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [ph.machine_health_summary, ph.fleet_kpi_report, ph.unit_history,
                                 ph.daily_fleet_kpi_history, pa.alert_resolution_times])
def test_batch_jobs_run_no_python(spark, sf0001, static_plans, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_health_summary_aggregates_before_joining(spark, sf0001, static_plans):
    plan = _plan(ph.summary(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # alerts reach the join only as one pre-aggregated row per unit
    alert_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "alerts" in line]
    assert alert_scan and all("resolved" in line for line in alert_scan)
    assert "BroadcastExchange" not in plan  # no broadcast on a size estimate


def test_scans_prune_columns(spark, sf0001, static_plans):
    plan = _plan(ph.unit_total_cycles(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "sensor_" not in scan and "op_setting" not in scan
