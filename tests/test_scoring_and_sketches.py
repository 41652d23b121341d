"""Request scoring against the frozen tree, its streaming twin, and the error bounds of the sketches."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from dailycast.plans import forecasting as FC
from dailycast.plans import models as M
from dailycast.plans.daily import checked_daily
from dailycast.streaming import jobs as ST


def test_stream_scoring_equals_batch_scoring(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.001"]
    batch = FC.score_forecast_requests(spark, data_dir).toPandas().sort_values("request_id").reset_index(drop=True)
    stream = ST.stream_forecast_scoring(spark, data_dir).toPandas().sort_values("request_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(batch[stream.columns], stream, check_dtype=False)
    assert batch.request_id.is_unique


def test_scored_requests_follow_the_frozen_tree(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.001"]
    scored = FC.score_forecast_requests(spark, data_dir)
    run = M.trained_run(spark, data_dir)
    tree = M.tree_of(run.models["tree_depth3"])
    cats = set(M.weekday_model_of(run.models["tree_depth3"]).getCategories())
    nodes, rows = tree.nodes(), scored.filter(F.col("status") != "rejected").collect()
    assert rows
    for r in rows:
        x = [r["budget_used"]] + [1.0 if (r["day_of_week"] == d and d in cats) else 0.0 for d in range(7)] + [
            float(r["promo"])]
        node = 1
        while "feature" in nodes[node]:
            node = 2 * node + (1 if x[nodes[node]["feature"]] > nodes[node]["threshold"] else 0)
        assert r["forecast_orders"] == nodes[node]["value"]
        if r["status"] == "imputed":
            assert r["budget_used"] == run.budget_median
    rejected = scored.filter(F.col("status") == "rejected")
    assert rejected.filter(F.col("forecast_orders").isNotNull() | F.col("budget_used").isNotNull()).count() == 0
    assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_approximate_quantiles_stay_within_their_rank_bounds(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.001"]
    approx = FC.approx_target_quantiles(spark, data_dir).toPandas()
    daily = checked_daily(spark, data_dir).select("shop_id", "line_code", "orders").toPandas()
    for r in approx.itertuples():
        values = np.sort(daily[(daily.shop_id == r.shop_id) & (daily.line_code == r.line_code)].orders.dropna().to_numpy())
        assert r.n == len(values)
        if not len(values):
            assert pd.isna(r.p50)
            continue
        assert r.p25 <= r.p50 <= r.p75
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = np.nonzero(values == got)[0] + 1
            assert ranks.size and min(abs(ranks - q * len(values))) <= 0.01 * len(values) + 1


def test_approximate_median_and_distinct_counts(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.001"]
    daily = checked_daily(spark, data_dir)
    budgets = np.sort(M.training_rows(daily).select("planned_ad_spend_pln").toPandas().planned_ad_spend_pln.dropna())
    row = FC.approx_median_impute(spark, data_dir).first()
    assert row["n_values"] == len(budgets)
    ranks = np.nonzero(budgets == row["approx_median"])[0] + 1
    assert min(abs(ranks - len(budgets) / 2)) <= 0.001 * len(budgets) + 1
    exact = {r["split"]: r for r in daily.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("shop_id", "line_code").alias("series"),
        F.count_distinct("date").alias("dates")).collect()}
    for r in FC.approx_split_profile(spark, data_dir).collect():
        e = exact[r["split"]]
        assert r["rows"] == e["rows"]
        assert abs(r["approx_series"] - e["series"]) <= 0.05 * e["series"]
        assert abs(r["approx_dates"] - e["dates"]) <= 0.05 * e["dates"]


def test_frozen_median_and_roundtrip_pass(spark, data_dirs, workspace):
    data_dir = data_dirs["sf0.001"]
    check = FC.frozen_median_check(spark, data_dir).first()
    assert check["passed"] and check["saved_median"] == check["loaded_median"]
    roundtrip = {r["model"]: r for r in FC.model_roundtrip(spark, data_dir).collect()}
    assert all(r["passed"] and r["max_abs_diff"] == 0.0 for r in roundtrip.values())
    assert roundtrip["tree_depth3"]["rows_compared"] == checked_daily(spark, data_dir).count()
