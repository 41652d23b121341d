"""Jobs for planning with the forecasts, against plain computations (values made up for the tests)."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from dailycast.ml.features import FEATURE_COLUMNS
from dailycast.ml.linear import fit_linear
from dailycast.ml.rules import tree_rules
from dailycast.ml.series_models import fit_series, forecast_by
from dailycast.ml.tree import predict_expr
from dailycast.operators.growth import yearly_growth
from dailycast.operators.ranges import usual_errors, with_range
from dailycast.plans import forecasting as FC
from dailycast.plans import models as M
from dailycast.plans import planning as P
from dailycast.plans.daily import checked_daily
from dailycast.sources.workspace import workspace_path

DAILY = "shop_id long, line_code string, date date, split string, day_of_week int, promo int, planned_ad_spend_pln double, orders double"


def made_up_days(seed: int, series: int, days: int) -> list[tuple]:
    rng, start = np.random.default_rng(seed), dt.date(2024, 1, 1)
    rows = []
    for s in range(series):
        for i in range(days):
            day, promo = start + dt.timedelta(days=i), int(rng.random() < 0.3)
            budget = None if rng.random() < 0.2 or s == 0 else float(rng.integers(0, 30)) * 10
            orders = float(rng.integers(0, 6) + 9 * promo + 4 * (day.weekday() == 5) + (budget or 0) // 40)
            rows.append((s, "A", day, "train" if i < days * 0.6 else "validation" if i < days * 0.8 else "test", day.weekday(), promo, budget, orders))
    return rows


def test_growth_compares_the_same_weekday_of_known_days(spark):
    day, before = dt.date(2025, 3, 3), dt.date(2024, 3, 4)
    rows = [(1, "A", day, 30.0), (1, "A", before, 20.0), (1, "B", day, 500.0), (1, "C", day, 5.0), (1, "C", before, None),
            (2, "A", day, 4.0), (2, "A", before, 0.0), (3, "A", day, None), (3, "A", before, 9.0), (3, "a", before - dt.timedelta(days=1), 9.0)]
    shops = spark.createDataFrame([(1, "PL", "toys")], "shop_id long, country_code string, category string")
    got = {(r.level, r.name): tuple(r)[3:] for r in yearly_growth(spark.createDataFrame(rows, "shop_id long, line_code string, date date, orders double"), shops).collect()}
    assert got == {("all", None): (2, 34.0, 20.0, 70.0), ("country", "PL"): (1, 30.0, 20.0, 50.0), ("country", None): (1, 4.0, 0.0, None),
                   ("category", "toys"): (1, 30.0, 20.0, 50.0), ("category", None): (1, 4.0, 0.0, None),
                   ("shop", "1"): (1, 30.0, 20.0, 50.0), ("shop", "2"): (1, 4.0, 0.0, None)}


def test_ranges_leave_out_one_error_in_twenty_at_either_end(spark):
    rng = np.random.default_rng(4)
    misses = {s: rng.integers(-9, 9, n).astype(float).tolist() for s, n in enumerate((18, 19, 38, 39, 100))}
    rows = [(s, "A", 10.0 + m, 10.0) for s, own in misses.items() for m in own]
    errors = usual_errors(spark.createDataFrame(rows, "shop_id long, line_code string, orders double, forecast double"))
    asked = spark.createDataFrame([(s, "A", 5.0) for s in range(5)] + [(1, "a", 5.0), (None, None, 5.0)], "shop_id long, line_code string, f double")
    got = with_range(asked, errors, "f").collect()
    assert len(got) == 7
    for r in got:
        own = sorted(misses[r.shop_id]) if r.line_code == "A" else []
        k = (len(own) + 1) // 20
        want = (max(5 + own[k - 1], 0), max(5 + own[-k], 0)) if k else (None, None)
        assert (r.error_days, r.low, r.high) == (len(own), *want)


def test_ranges_of_requests(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.001"]
    got = {r.request_id: r for r in P.forecast_ranges(spark, data_dir).collect()}
    scored = {r.request_id: r.forecast_orders for r in FC.score_forecast_requests(spark, data_dir).collect() if r.status != "rejected"}
    assert {i: r.forecast_orders for i, r in got.items()} == scored
    assert any(r.low is not None for r in got.values())
    report = spark.read.option("header", True).option("inferSchema", True).csv(workspace_path(spark, "reports", "forecast_range_coverage")).first()
    assert report.test_days >= report.days_with_range >= report.days_within > report.days_with_range / 2


def test_rules_lead_every_row_to_its_forecast():
    names = list(FEATURE_COLUMNS)
    nodes = {1: {"feature": 0, "threshold": 50.0, "value": 0}, 2: {"feature": names.index("dow_5"), "threshold": 0.5, "value": 0}, 3: {"feature": 0, "threshold": 90.0, "value": 0},
             4: {"feature": names.index("promo"), "threshold": 0.5, "value": 0}, 5: {"value": 3.0}, 6: {"value": 4.0}, 7: {"value": 5.0}, 8: {"value": 1.0}, 9: {"value": 2.0}}
    weekdays = [0, 1, 2, 3, 4, 6]
    assert [(r.budget_above, r.budget_at_most, r.weekdays, r.promo, r.forecast) for r in tree_rules(nodes, names, list(range(7)))] == [
        (None, 50.0, weekdays, [0], 1.0), (None, 50.0, weekdays, [1], 2.0), (None, 50.0, [5], [0, 1], 3.0),
        (50.0, 90.0, list(range(7)), [0, 1], 4.0), (90.0, None, list(range(7)), [0, 1], 5.0)]
    # Saturdays were never seen in training: their indicator stays 0
    assert tree_rules(nodes, names, weekdays)[0].weekdays == list(range(7)) and tree_rules(nodes, names, weekdays)[2].weekdays == []


def test_explained_rules_cover_all_days(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.001"]
    rules = P.explain_production_tree(spark, data_dir).collect()
    run = M.trained_run(spark, data_dir)
    rows = run.models["tree_depth3"].transform(run.daily.filter("orders IS NOT NULL AND split <> 'test'")).collect()
    for r in rows:
        own = [x for x in rules if r.day_of_week in x.weekdays and r.promo in x.promo and (x.budget_above is None or r.budget_imputed > x.budget_above)
               and (x.budget_at_most is None or r.budget_imputed <= x.budget_at_most)]
        assert len(own) == 1 and own[0].forecast == r.forecast
    mae = {r.split: r for r in FC.mae_by_split(spark, data_dir).collect() if r.model == "tree_depth3"}
    for split, name in (("train", "training"), ("validation", "validation")):
        days = [(x[f"{name}_days"], x[f"{name}_mae"]) for x in rules]
        assert sum(n for n, _ in days) == mae[split].evaluated_days
        assert sum(n * (e or 0) for n, e in days) / mae[split].evaluated_days == pytest.approx(mae[split].mae)


@pytest.mark.parametrize("job", [P.explain_production_tree, P.forecast_ranges, P.reconcile_forecasts, P.choose_model_per_series])
def test_absent_model_is_an_error(spark, data_dirs, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, data_dirs["sf0.001"], model_root=str(tmp_path))


def test_errors_of_plan_and_model_add_up(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.01"]
    got = P.reconcile_forecasts(spark, data_dir).collect()
    scored = {r.request_id: r for r in FC.score_forecast_requests(spark, data_dir).collect() if r.status != "rejected"}
    daily = {(r.shop_id, r.line_code, r.date): r for r in checked_daily(spark, data_dir).filter("orders IS NOT NULL").collect()}
    want = {i: daily[key] for i, r in scored.items() if (key := (r.shop_id, r.line_code, r.target_date)) in daily}
    assert sorted(r.request_id for r in got) == sorted(want) and want
    median = M.trained_run(spark, data_dir).budget_median
    for r in got:
        asked, day = scored[r.request_id], want[r.request_id]
        assert (r.orders, r.split, r.error) == (day.orders, day.split, day.orders - asked.forecast_orders)
        assert r.plan_error + r.model_error == pytest.approx(r.error)
        if (asked.promo, asked.budget_used, asked.day_of_week) == (day.promo, median if day.planned_ad_spend_pln is None else day.planned_ad_spend_pln, day.day_of_week):
            assert r.plan_error == 0


@pytest.mark.parametrize("penalty", [1.0, 250.0])
def test_linear_model_equals_a_dense_fit(spark, penalty):
    table = spark.createDataFrame(made_up_days(5, 3, 120), DAILY)
    prepared = PipelineModel(stages=M.fit_models(table, depths={"tree_depth3": 3}).models["tree_depth3"].stages[:-1])
    got = fit_linear(table, prepared, penalty).transform(table).orderBy("shop_id", "date").collect()
    x, y = np.array([[float(r[c]) for c in FEATURE_COLUMNS] for r in got]), np.array([r.orders for r in got])
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + penalty * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    assert [r.forecast for r in got] == pytest.approx((y.mean() + centred @ weights).tolist(), rel=1e-6)


def test_linear_forecasts_follow_the_budget(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.01"]
    got = {r.request_id: r for r in P.forecast_beyond_range(spark, data_dir).collect()}
    scored = {r.request_id: r for r in FC.score_forecast_requests(spark, data_dir).collect() if r.status == "extrapolated"}
    assert got.keys() == scored.keys() and got
    slopes, groups = [], {}
    for i, r in got.items():
        assert (r.budget_used, r.tree_forecast) == (scored[i].budget_used, scored[i].forecast_orders)
        groups.setdefault((scored[i].day_of_week, scored[i].promo), []).append(r)
    for own in groups.values():
        slopes += [(a.linear_forecast - own[0].linear_forecast) / (a.budget_used - own[0].budget_used) for a in own[1:] if a.budget_used != own[0].budget_used]
    assert slopes and slopes == pytest.approx([slopes[0]] * len(slopes)) and slopes[0] > 0


def test_series_trees_equal_the_distributed_ones(spark):
    table = spark.createDataFrame(made_up_days(6, 4, 200), DAILY)
    scored = table.join(fit_series(M.training_rows(table)), ["shop_id", "line_code"])
    scored = scored.withColumns({"own_tree": forecast_by("own"), "own_median": forecast_by("median")}).persist()
    for s in range(1, 4):
        own = scored.filter(F.col("shop_id") == s)
        models = M.fit_models(table.filter(F.col("shop_id") == s), depths={"tree_depth3": 3}).models
        rows = models["tree_depth3"].transform(own).collect()
        assert len(rows) == 200 and [r.own_tree for r in rows] == [r.forecast for r in rows]
        assert {r.own_median for r in rows} == {M.baseline_of(models["baseline_median"]).getMedian()}
    # the first series has no budget at all, so budgets leave its forecasts alone
    first = scored.filter("shop_id = 0").withColumn("planned_ad_spend_pln", F.lit(1e6)).withColumn("again", forecast_by("own"))
    assert first.filter("again <> own_tree OR own_tree IS NULL").count() == 0 < first.select("own_tree").distinct().count() - 1


def test_chosen_models(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.01"]
    got = {(r.shop_id, r.line_code): r for r in P.choose_model_per_series(spark, data_dir).collect()}
    run = M.trained_run(spark, data_dir)
    frozen = M.tree_of(run.models["tree_depth3"])
    saved = spark.read.parquet(f"{run.model_root}/series_models").select("shop_id", "line_code", "model")
    rows = run.models["tree_depth3"].transform(run.daily.filter("orders IS NOT NULL")).join(saved, ["shop_id", "line_code"])
    rows = rows.withColumn("by_choice", forecast_by("model")).withColumn("pooled", predict_expr(frozen.nodes(), frozen.getFeatures()))
    mae = {(r.shop_id, r.line_code, r.split): r for r in rows.groupBy("shop_id", "line_code", "split").agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("orders") - F.col("by_choice"))).alias("chosen"), F.avg(F.abs(F.col("orders") - F.col("pooled"))).alias("pooled")).collect()}
    both = {key[:2] for key in mae if key[2] == "train"} & {key[:2] for key in mae if key[2] == "validation"}
    assert got.keys() == both and {"own"} < {r.chosen for r in got.values()}
    for key, r in got.items():
        assert r.training_days == mae[*key, "train"].n and r.validation_days == mae[*key, "validation"].n
        assert r.mae_pooled == pytest.approx(mae[*key, "validation"].pooled)
        assert min(r.mae_median, r.mae_pooled, r.mae_own) == pytest.approx(mae[*key, "validation"].chosen, abs=1e-4)
        test = mae.get((*key, "test"))
        assert (r.test_days, r.test_mae_chosen, r.test_mae_pooled) == ((test.n, pytest.approx(test.chosen), pytest.approx(test.pooled)) if test else (0, None, None))
