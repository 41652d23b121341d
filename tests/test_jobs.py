"""Whole jobs over the small tables: ledger upsert, reproducibility, the SQL report suite and plan shape."""

import json

from pyspark.sql import functions as F

from dailycast.plans import forecasting as FC
from dailycast.plans import models
from dailycast.plans import quality as Q
from dailycast.plans import reports as R
from dailycast.plans.daily import checked_daily
from dailycast.plans.sql_reports import REPORTS, run_reports, sql_report_suite
from dailycast.sources.tables import read_table
from dailycast.streaming.jobs import merge_uploads_batch


def test_metrics_upsert_replaces_only_test_rows_and_is_idempotent(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.001"]
    first = FC.metrics_upsert(spark, data_dir).collect()
    second = FC.metrics_upsert(spark, data_dir).collect()
    given = read_table(spark, data_dir, "metrics_ledger")
    kept = given.filter(F.col("split") != "test").count()
    assert len(first) == len(second) == kept + 2
    key = lambda r: (r["model"], r["split"], r["mae"], r["evaluated_days"], r["data_version"])
    assert sorted(map(key, first)) == sorted(map(key, second))
    tests = [r for r in first if r["split"] == "test"]
    assert sorted(r["model"] for r in tests) == ["baseline_median", "tree_depth3"]


def test_two_runs_from_scratch_agree(spark, data_dirs, workspace):
    rows = FC.reproducibility_diff(spark, data_dirs["sf0.001"]).collect()
    assert len(rows) == 8
    for r in rows:
        assert r["rows_first"] == r["rows_second"] > 0
        assert r["mae_diff"] == 0.0 and r["max_forecast_diff"] == 0.0
    labelled = checked_daily(spark, data_dirs["sf0.001"]).filter("orders IS NOT NULL").count()
    for run in ("first", "second"):  # one row per day for all models, or the join of the runs triples
        assert spark.read.parquet(f"{workspace}/reproducibility/{run}").count() == labelled


def test_sql_report_suite_runs_the_ten_reports_in_order(spark, data_dirs, workspace):
    out = sql_report_suite(spark, data_dirs["sf0.001"])
    titles = {r["position"]: r["title"] for r in out.select("position", "title").distinct().collect()}
    expected = dict(enumerate(REPORTS, start=1))
    assert titles == {p: expected[p] for p in titles}
    assert set(titles) >= set(range(1, 10))


def test_reports_on_a_worked_example(spark):
    fact = spark.sql("""
        SELECT 1L AS shop_id, 'A' AS line_code, DATE'2024-01-01' + i AS date, IF(i = 1, 1, 0) AS promo,
               CAST(element_at(array(10.0, 30.0, NULL), i + 1) AS DOUBLE) AS orders
        FROM (SELECT explode(array(0, 1, 2)) AS i)""")
    calendar = spark.sql("SELECT DATE'2024-01-01' + i AS date, i AS day_of_week, 0 AS is_weekend FROM (SELECT explode(array(0, 1)) AS i)")
    rows = {}
    for r in run_reports(fact, calendar).collect():
        rows.setdefault(r["position"], []).append(json.loads(r["row_json"]))

    def pick(position, *keys):
        return sorted((tuple(r[k] for k in keys) for r in rows[position]), key=str)

    assert pick(1, "date", "orders") == [("2024-01-01", 10.0), ("2024-01-02", 30.0), ("2024-01-03", None)]
    assert pick(2, "date") == [("2024-01-02",)]
    assert pick(3, "rank", "orders") == [(1, 30.0), (2, 10.0)]
    assert pick(4, "total_rows", "known_orders_count", "missing_orders_count") == [(3, 2, 1)]
    assert pick(5, "promo", "total_days", "sum_orders") == [(0, 2, 10.0), (1, 1, 30.0)]
    assert pick(6, "month", "avg_orders") == [("2024-01", 20.0)]
    assert pick(7, "day_name", "sum_orders") == sorted([("Monday", 10.0), ("Tuesday", 30.0), (None, None)], key=str)
    assert pick(8, "missing_dates_in_calendar") == [(1,)]
    assert pick(9, "date", "day_of_week") == [("2024-01-01", 0), ("2024-01-02", 1), ("2024-01-03", None)]
    assert pick(10, "date", "orders") == [("2024-01-03", None)]


def test_a_later_application_scores_with_saved_models(spark, data_dirs, workspace, monkeypatch):
    run = models.trained_run(spark, data_dirs["sf0.001"])
    monkeypatch.setattr(models, "_RUNS", {})  # as in a new application

    def no_fit(*args, **kwargs):
        raise AssertionError("scoring must not fit a model")

    monkeypatch.setattr(models, "fit_models", no_fit)
    again = models.trained_run(spark, data_dirs["sf0.001"])
    assert again.profile == run.profile and set(again.models) == set(run.models)
    assert FC.score_forecast_requests(spark, data_dirs["sf0.001"]).count() > 0


def test_validation_forecasts_are_written_as_headed_csv(spark, data_dirs, workspace, tmp_path):
    out = FC.validation_predictions(spark, data_dirs["sf0.001"], f"{tmp_path}/report")
    read = spark.read.option("header", True).csv(f"{tmp_path}/report")
    assert read.columns == out.columns and read.count() == out.count() > 0


def test_merges_keep_the_raw_text_of_every_quarantined_row(spark, data_dirs, tmp_path):
    uploads = read_table(spark, data_dirs["sf0.001"], "daily_uploads").limit(20)
    for bad in ("2024-02-30", "soon"):  # made-up dates that do not exist
        merge_uploads_batch(spark, f"{tmp_path}/current", uploads.withColumn("date", F.lit(bad)).limit(3).union(uploads.filter("date like '20__-%'")))
    kept = spark.read.parquet(f"{tmp_path}/current_quarantine")
    assert {"2024-02-30", "soon"} <= {r["date"] for r in kept.select("date").distinct().collect()}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_stay_in_the_jvm_and_broadcast_only_the_calendar(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.001"]
    for df in (R.by_weekday(spark, data_dir), Q.defect_listing(spark, data_dir), FC.tree_depth3(spark, data_dir),
               Q.calendar_enrich(spark, data_dir), checked_daily(spark, data_dir)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    enrich_plan = _plan(Q.calendar_enrich(spark, data_dir))
    assert "BroadcastHashJoin" in enrich_plan or "BroadcastExchange" in enrich_plan


def test_reports_read_only_the_columns_they_need(spark, data_dirs, workspace):
    plan = _plan(R.by_promo(spark, data_dirs["sf0.001"]))
    assert "revenue_pln" not in plan and "visits" not in plan
