"""The daily run over the stored tables, repeated, and against figures worked out from its inputs."""

from fleethealth.operators.features import feature_matrix, reached_by
from fleethealth.operators.health import latest_prediction
from fleethealth.plans.daily import daily_fleet_update
from fleethealth.sources.tables import read_table


def test_features_need_only_the_readings_within_reach(spark, sf0001):
    log = read_table(spark, sf0001, "telemetry_logs")
    new, earlier = log.filter("id % 50 = 7 or time_in_cycles > 150"), log.filter("not (id % 50 = 7 or time_in_cycles > 150)")
    near = earlier.filter("unit_number % 2 = 0")
    new = new.filter("unit_number % 2 = 0 and time_in_cycles > 100")
    whole = feature_matrix(near.unionByName(new), dedup=True).join(new.select("id"), "id", "left_semi")
    part = feature_matrix(reached_by(new, near).unionByName(new), dedup=True).join(new.select("id"), "id", "left_semi")
    assert whole.count() > 0 and whole.exceptAll(part).count() == part.exceptAll(whole).count() == 0
