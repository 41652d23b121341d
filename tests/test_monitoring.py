"""Monitoring jobs and trials of changed models, against plain computations (values made up for the tests)."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dailycast.operators.checks import DataCheckError
from dailycast.operators.effects import series_effects
from dailycast.operators.monitoring import input_drift, rolling_errors
from dailycast.operators.versions import VERSION_FIELDS, known_at, version_history
from dailycast.plans import forecasting as FC
from dailycast.plans import models as M
from dailycast.plans import monitoring as W
from dailycast.plans import quality as Q
from dailycast.plans.daily import checked_daily
from dailycast.sources.current_table import latest_per_key, parse_upload_rows
from tests.helpers import uploads

DAY = dt.date(2025, 6, 1)


def test_rolling_errors_count_calendar_days(spark):
    rng = np.random.default_rng(1)
    offsets = sorted(rng.choice(80, 50, replace=False).tolist()) + [200]
    rows = [(s, "A", DAY + dt.timedelta(days=int(i)), None if rng.random() < 0.2 or i == 200 else float(rng.integers(0, 50)), 20.0 + s, 25.0) for s in (1, 2) for i in offsets]
    table = spark.createDataFrame(rows, "shop_id long, line_code string, date date, orders double, forecast_tree_depth3 double, forecast_baseline_median double")
    got = rolling_errors(table).collect()
    assert len(got) == len(rows)
    for r in got:
        for days in (7, 30):
            own = [x for x in rows if x[0] == r.shop_id and 0 <= (r.date - x[2]).days < days and x[3] is not None]
            assert r[f"days_{days}"] == len(own)
            assert r[f"mae_{days}"] == (pytest.approx(np.mean([abs(x[3] - x[4]) for x in own])) if own else None)
        assert r.baseline_mae_30 == (pytest.approx(np.mean([abs(x[3] - x[5]) for x in own])) if own else None)
        assert r.under_30 == (pytest.approx(np.mean([max(x[3] - x[4], 0) for x in own])) if own else None)
        assert r.over_30 is None if not own else r.under_30 + r.over_30 == pytest.approx(r.mae_30)


def test_monitoring_needs_saved_models(spark, data_dirs, workspace, tmp_path):
    with pytest.raises(FileNotFoundError):
        W.monitor_forecast_error(spark, data_dirs["sf0.001"], model_root=str(tmp_path))
    daily = checked_daily(spark, data_dirs["sf0.001"])
    assert W.monitor_forecast_error(spark, data_dirs["sf0.001"]).count() == daily.filter("split = 'test'").count()


def test_versions_give_the_table_of_any_moment(spark, data_dirs):
    t = [dt.datetime(2024, 1, 2, h) for h in range(9)]
    sent = [("85", "a", 0), ("85.0", "b", 1), ("90", "a", 2), ("85", "a", 3), ("85", "a", 3), ("70", "a", 4), ("71", "b", 4), (None, "a", 5), ("nan", "b", 6), ("-3", "a", 7)]
    rows = [(1, "A", "2024-01-01", "0", "10", orders, "5", "50", name, t[i]) for orders, name, i in sent]
    found = version_history(parse_upload_rows(uploads(spark, rows))).orderBy("version").collect()
    assert [(r.version, r.orders, r.orders_invalid, r.valid_from, r.valid_to) for r in found] == [
        (1, 85, 0, t[0], t[2]), (2, 90, 0, t[2], t[3]), (3, 85, 0, t[3], t[4]), (4, 71, 0, t[4], t[5]), (5, None, 0, t[5], t[7]), (6, None, 1, t[7], None)]


def test_version_history_equals_latest_arrivals(spark, data_dirs, workspace):
    history = W.daily_version_history(spark, data_dirs["sf0.001"]).persist()
    raw = spark.read.parquet(f"{data_dirs['sf0.001']}/daily_uploads.parquet")
    parsed = parse_upload_rows(raw).filter("date IS NOT NULL").persist()
    columns = ["shop_id", "line_code", "date", *VERSION_FIELDS]
    for moment in (dt.datetime(2023, 9, 1, 12), dt.datetime(2024, 12, 31), dt.datetime(2030, 1, 1)):
        then = latest_per_key(parsed.filter(F.col("received_at") <= F.lit(moment).cast(parsed.schema["received_at"].dataType))).select(*columns)
        now = known_at(history, moment).select(*columns)
        assert now.count() == then.count() > 0 and now.exceptAll(then).count() == 0


def test_effects_equal_a_dense_fit(spark):
    rng = np.random.default_rng(2)
    rows, start = [], {s: float(rng.integers(0, 900)) for s in range(12)}
    for i in range(900):
        s, a, b, c = int(rng.integers(12)), float(rng.integers(0, 2)), float(rng.uniform(0, 2000)), float(rng.integers(0, 3))
        rows.append((s, "A", a, b, c, start[s] + 7 * a + 0.02 * b - 3 * c + float(rng.normal())))
    table = spark.createDataFrame(rows, "shop_id long, line_code string, a double, b double, c double, orders double")
    terms = {"a": F.col("a"), "b": F.col("b"), "c": F.col("c"), "shop": F.col("shop_id") * 5.1, "twice": F.col("c") * 2}
    got = series_effects(table, terms, "orders")
    x = np.array([[r[2], r[3], r[4], *(float(r[0] == s) for s in range(12))] for r in rows])
    want = np.linalg.lstsq(x, np.array([r[5] for r in rows]), rcond=None)[0]
    assert [got["a"], got["b"]] == pytest.approx(want[:2].tolist(), rel=1e-7)
    assert got["c"] is None and got["twice"] is None and got["shop"] is None
    assert series_effects(table, {"c": F.col("c"), "a": F.col("a"), "b": F.col("b")}, "orders")["c"] == pytest.approx(want[2], rel=1e-7)
    assert series_effects(table.limit(0), terms, "orders") == dict.fromkeys(terms)


def test_drift_equals_a_plain_distance(spark):
    rng = np.random.default_rng(3)
    rows = [("train", dt.date(2024, 1, 1), int(rng.integers(0, 7)), int(rng.integers(0, 2)), float(rng.integers(0, 90)), 1.0) for _ in range(500)]
    rows += [("train", dt.date(2024, 1, 1), 3, 1, 1e6, None)]
    rows += [("validation", dt.date(2024, 11, 5), int(rng.integers(0, 7)), 1, None if rng.random() < 0.2 else float(rng.integers(40, 130)), None) for _ in range(300)]
    rows += [("test", dt.date(2025, 6, 5), 0, 0, 5000.0, 1.0), ("test", dt.date(2025, 7, 5), 0, 0, None, 1.0)]
    table = spark.createDataFrame(rows, "split string, date date, day_of_week int, promo int, planned_ad_spend_pln double, orders double")
    got = {(r.month, r.feature): r for r in input_drift(table).collect()}
    frame = pd.DataFrame(rows, columns=["split", "date", "day_of_week", "promo", "budget", "orders"])
    train, month = frame[(frame.split == "train") & frame.orders.notna()], frame[frame.split == "validation"]
    for c in ("day_of_week", "promo"):
        both = [x[c].value_counts(normalize=True) for x in (train, month)]
        assert got["2024-11", c].drift == pytest.approx(both[0].sub(both[1], fill_value=0).abs().sum() / 2)
    a, b = train.budget.to_numpy(), month.budget.dropna().to_numpy()
    assert got["2024-11", "planned_ad_spend_pln"].drift == pytest.approx(max(abs((a <= x).mean() - (b <= x).mean()) for x in [*a, *b]))
    assert got["2024-11", "planned_ad_spend_pln"].missing_share == pytest.approx(month.budget.isna().mean())
    assert got["2025-06", "planned_ad_spend_pln"].drift == 1 and got["2025-07", "planned_ad_spend_pln"].drift is None
    assert len(got) == 9 and got["2025-07", "promo"].rows == 1


def test_recent_orders_never_reach_the_next_two_forecasts(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.001"]
    errors = {(r.model, r.split): r for r in W.train_with_history(spark, data_dir).collect()}
    plain = {(r.model, r.split): r for r in FC.mae_by_split(spark, data_dir).collect()}
    assert errors["tree_depth3", "validation"].mae == pytest.approx(plain["tree_depth3", "validation"].mae)
    assert errors["tree_depth3_history", "train"].mae < errors["tree_depth3", "train"].mae
    run = M.trained_run(spark, data_dir)
    model = M.load_model(spark, f"{run.model_root}/tree_depth3_history")
    series = run.daily.filter("split = 'validation' AND orders IS NOT NULL").groupBy("shop_id", "line_code").count().orderBy(F.desc("count"), "shop_id", "line_code").first()
    own = run.daily.filter((F.col("shop_id") == series.shop_id) & (F.col("line_code") == series.line_code))
    day = own.filter("split = 'validation' AND orders IS NOT NULL").agg(F.min("date")).first()[0] + dt.timedelta(days=30)
    changed = own.withColumn("orders", F.when(F.col("date") == F.lit(day), F.lit(1e6)).otherwise(F.col("orders")))
    before, after = ({r.date: (r.forecast, r.mean_7) for r in model.transform(x).collect()} for x in (own, changed))
    near = [day + dt.timedelta(days=i) for i in range(2) if day + dt.timedelta(days=i) in before]
    assert all(before[d] == after[d] for d in near)
    assert any(before[d] != after[d] for d in before)


def test_quarterly_models_know_earlier_days_only(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.001"]
    rows = {r.quarter: r for r in W.retrain_quarterly(spark, data_dir).collect()}
    daily = checked_daily(spark, data_dir).filter("orders IS NOT NULL")
    assert sorted(rows) == ["2025-Q1", "2025-Q2", "2025-Q3", "2025-Q4"]
    start = dt.date(2025, 4, 1)
    earlier = daily.filter(F.col("date") < F.lit(start))
    assert rows["2025-Q2"].training_rows == earlier.count()
    saved = M.load_model(spark, f"{M.trained_run(spark, data_dir).model_root}/quarterly/2025-Q2")
    own = M.fit_models(earlier.withColumn("split", F.lit("train")), depths={"tree_depth3": 3}).models["tree_depth3"]
    assert M.imputer_of(saved).getMedian() == M.imputer_of(own).getMedian()
    assert M.tree_of(saved).nodes() == M.tree_of(own).nodes()


def test_feature_selections(spark, data_dirs, workspace):
    with pytest.raises(DataCheckError, match="orders.*visits"):
        W.compare_feature_sets(spark, "no such folder", (("visits", "promo"), ("orders",)))
    data_dir = data_dirs["sf0.001"]
    rows = {(r.features, r.split): r.mae for r in W.compare_feature_sets(spark, data_dir).collect()}
    plain = {(r.model, r.split): r.mae for r in FC.mae_by_split(spark, data_dir).collect()}
    assert len(rows) == 14
    for split in ("train", "validation"):
        assert rows["day_of_week+promo+planned_ad_spend_pln", split] == pytest.approx(plain["tree_depth3", split], rel=1e-12)


def test_quarantine_summary_has_every_rule(spark, data_dirs, workspace):
    rows = W.quarantine_summary(spark, data_dirs["sf0.001"]).collect()
    series = Q.quarantined_series(spark, data_dirs["sf0.001"]).collect()
    assert len(rows) == 7 and sum(r.series for r in rows) == len(series) and sum(r.raw_rows for r in rows) == sum(r.raw_rows for r in series)
    kept = spark.read.parquet(f"{workspace}/quarantine_summaries")
    assert kept.filter("summarised_at IS NOT NULL").count() >= 7


def test_versions_need_one_shuffle(spark):
    columns = "shop_id long, line_code string, date date, promo int, planned_ad_spend_pln double, orders double, visits long, revenue_pln double, orders_invalid int, received_at timestamp, source_file string"
    plan = version_history(spark.createDataFrame([], columns))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
