"""Jobs without a SQL statement: approximate reports, loading laws, clean copies and deletes."""

from pyspark.sql import functions as F

from fleethealth.operators import history as HI
from fleethealth.operators import reports as R
from fleethealth.plans import evaluation as pe
from fleethealth.plans import loading as pl
from fleethealth.plans import quality as pq
from fleethealth.sources.tables import read_table
from oracle import compare, duckdb_result


def test_quantiles_are_within_one_percent_of_rank(spark, sf001):
    got = {r.model_version: r for r in pe.approx_probability_quantiles(spark, sf001).collect()}
    p = read_table(spark, sf001, "prediction_logs").select("model_version", "failure_probability").toPandas()
    for version, grp in p.groupby("model_version"):
        values = sorted(grp["failure_probability"])
        n = len(values)
        row = got[version]
        assert row.predictions == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_daily_active_units_within_five_percent(spark, sf001):
    got = {r.day: r for r in pe.approx_daily_active_units(spark, sf001).collect()}
    exact = duckdb_result(sf001, """
        SELECT CAST(timestamp AS DATE) AS day, count(DISTINCT id) AS readings, count(DISTINCT unit_number) AS units
        FROM telemetry_logs GROUP BY 1""")
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        row = got[rec.day.date() if hasattr(rec.day, "date") else rec.day]
        assert row.readings == rec.readings
        assert abs(row.units - rec.units) <= max(1, 0.05 * rec.units)


def test_telemetry_dedup_keeps_lowest_id_per_cycle(spark, sf001):
    sql = """
    SELECT * FROM (SELECT DISTINCT * FROM telemetry_logs WHERE time_in_cycles IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY unit_number, time_in_cycles ORDER BY id) = 1"""
    expected = duckdb_result(sf001, sql)
    for c in expected.columns:
        if c.startswith(("op_", "sensor_")):
            expected[c] = expected[c].where(~expected[c].isna(), None)
    assert compare(pq.telemetry_dedup(spark, sf001), expected) == []


def test_backfill_and_next_cycles(spark, scratch):
    rows = []
    for unit, life in ((1, 130), (2, 120), (3, 115)):
        rows += [("DS1", unit, c, float(c)) for c in range(1, life + 1)]
    hist = spark.createDataFrame(rows, "dataset string, unit_number int, time_in_cycles int, sensor_2 double")
    for c in [f"sensor_{i}" for i in range(1, 22) if i != 2] + ["op_setting_1", "op_setting_2", "op_setting_3"]:
        hist = hist.withColumn(c, F.lit(1.0))
    loaded = HI.backfill_history(hist)
    assert loaded.count() == 300
    nxt = HI.ingest_next_cycles(hist, loaded, n=1)
    assert sorted((r.unit_number, r.time_in_cycles) for r in nxt.collect()) == [(1, 111), (2, 101), (3, 91)]
    missing = HI.backfill_history(hist, {("DS1", 99): 10})
    assert missing.count() == 0


def test_demo_backfill_job(spark, sf001):
    df = pl.demo_backfill(spark, sf001)
    expected = duckdb_result(sf001, """
        SELECT count(*) AS n FROM (SELECT DISTINCT * FROM run_history WHERE dataset = 'DS1' AND
        ((unit_number = 1 AND time_in_cycles <= 110) OR (unit_number = 2 AND time_in_cycles <= 100)
         OR (unit_number = 3 AND time_in_cycles <= 90))) t""")
    assert df.count() == int(expected.n[0])
    assert df.select("id").distinct().count() == df.count()


def test_cascade_delete_laws(spark, sf001):
    kept = pq.cascade_delete_readings(spark, sf001)
    t = read_table(spark, sf001, "telemetry_logs")
    p = read_table(spark, sf001, "prediction_logs")
    kept_t = kept.filter("table = 'telemetry_logs'").select("id")
    kept_p = kept.filter("table = 'prediction_logs'").select("id")
    removed = t.select("id").distinct().subtract(kept_t)
    assert removed.count() + kept_t.count() == t.select("id").distinct().count()
    dangling = p.join(kept_p, "id").join(removed.withColumnRenamed("id", "telemetry_id"), "telemetry_id")
    assert dangling.count() == 0


def test_feed_report_and_parse_agree(spark, sf001):
    parsed = pq.parse_telemetry_json(spark, sf001)
    report = pq.feed_quarantine_report(spark, sf001).collect()
    assert parsed.count() == read_table(spark, sf001, "reading_feed").count()
    assert sum(r.deliveries for r in report) == parsed.filter(~F.col("valid")).count()
    bad = parsed.filter(~F.col("valid") & F.col("unit_number").isNotNull()).count()
    assert bad == 0


def test_active_units_keep_no_sketch_per_reading(spark, sf001):
    telemetry = read_table(spark, sf001, "telemetry_logs")
    daily = R.daily_active_units(telemetry)
    plan = daily._jdf.queryExecution().sparkPlan().toString()
    sketched = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketched and not any("id#" in line.split("functions=")[0] for line in sketched)
    exact = {r.day: r for r in telemetry.groupBy(F.to_date("timestamp").alias("day")).agg(F.countDistinct("id").alias("readings"), F.countDistinct("unit_number").alias("units")).collect()}
    got = daily.collect()
    assert len(got) == len(exact) > 0 and all(r.readings == exact[r.day].readings and abs(r.units - exact[r.day].units) <= max(1, 0.05 * exact[r.day].units) for r in got)
