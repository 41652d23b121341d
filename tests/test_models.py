"""Feature preparation, baselines and the exact tree against a brute-force NumPy tree."""

import json

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from dailycast.ml import tree
from dailycast.ml.baseline import MedianBaseline
from dailycast.ml.features import FEATURE_COLUMNS, MedianImputer, WeekdayIndicators, validate_features
from dailycast.ml.persistence import load_model, save_model
from dailycast.ml.tree import ExactTreeRegressor
from dailycast.operators.checks import DataCheckError
from dailycast.plans.daily import checked_daily


def brute_force_tree(X: np.ndarray, y: np.ndarray, depth: int) -> dict:
    """Exhaustive greedy squared-error tree with node-local midpoint thresholds."""
    nodes = {}

    def grow(idx, node, level):
        n, s = len(idx), y[idx].sum()
        nodes[node] = {"value": s / n, "n": n}
        if level == depth:
            return
        best = None
        for f in range(X.shape[1]):
            order = idx[np.argsort(X[idx, f], kind="stable")]
            xs, ys = X[order, f], y[order]
            cum = np.cumsum(ys)
            for i in range(len(xs) - 1):
                if xs[i] == xs[i + 1]:
                    continue
                nl, sl = i + 1, cum[i]
                nr, sr = n - nl, s - sl
                score = sl * sl / nl + sr * sr / nr
                if best is None or score > best[0]:
                    best = (score, f, (xs[i] + xs[i + 1]) / 2)
        if best is not None and best[0] > s * s / n:
            _, f, t = best
            nodes[node].update(feature=f, threshold=t)
            grow(idx[X[idx, f] <= t], 2 * node, level + 1)
            grow(idx[X[idx, f] > t], 2 * node + 1, level + 1)

    grow(np.arange(len(y)), 1, 0)
    return nodes


def predict(nodes: dict, x: np.ndarray) -> float:
    node = 1
    while "feature" in nodes[node]:
        node = 2 * node + (1 if x[nodes[node]["feature"]] > nodes[node]["threshold"] else 0)
    return nodes[node]["value"]


def made_up_features(rng, n):
    """Random stand-in rows: a budget with repeats and ties, weekday indicators, promo."""
    budget = rng.choice(np.round(rng.uniform(0, 1500, 60), 2), size=n)
    dow = rng.integers(0, 7, size=n)
    promo = rng.integers(0, 2, size=n)
    y = np.round(40 + 0.03 * budget + 25 * promo + 15 * (dow == 5) + rng.normal(0, 8, n)).clip(0)
    X = np.column_stack([budget] + [(dow == d).astype(float) for d in range(7)] + [promo.astype(float)])
    return X, y


@pytest.mark.parametrize("depth", [1, 3, 5])
def test_tree_matches_brute_force_on_made_up_rows(spark, depth):
    rng = np.random.default_rng(7 + depth)
    X, y = made_up_features(rng, 400)
    rows = [tuple(float(v) for v in x) + (float(t),) for x, t in zip(X, y)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", orders double")
    model = ExactTreeRegressor(featuresCols=list(FEATURE_COLUMNS), maxDepth=depth).fit(df)
    want = brute_force_tree(X, y, depth)
    got = model.nodes()
    assert set(got) == set(want)
    for k in want:
        assert got[k].get("feature") == want[k].get("feature")
        assert got[k].get("threshold") == pytest.approx(want[k].get("threshold")) if "threshold" in want[k] else True
        assert got[k]["value"] == pytest.approx(want[k]["value"], rel=1e-12)
    scored = model.transform(df).select("forecast").toPandas()["forecast"].to_numpy()
    assert np.allclose(scored, [predict(want, x) for x in X], rtol=1e-12)


def test_tree_matches_brute_force_on_whole_training_split(spark, data_dirs, workspace):
    daily = checked_daily(spark, data_dirs["sf0.001"])
    train = daily.filter((F.col("split") == "train") & F.col("orders").isNotNull())
    prep = Pipeline(stages=[MedianImputer(), WeekdayIndicators()]).fit(train)
    feats = prep.transform(daily).select(*FEATURE_COLUMNS, F.col("promo").cast("double").alias("p"), "orders", "split")
    pdf = feats.toPandas()
    tr = pdf[(pdf.split == "train") & pdf.orders.notna()]
    X = tr[list(FEATURE_COLUMNS[:-1]) + ["p"]].to_numpy(dtype=float)
    want = brute_force_tree(X, tr.orders.to_numpy(dtype=float), 3)
    model = ExactTreeRegressor(featuresCols=list(FEATURE_COLUMNS), maxDepth=3).fit(prep.transform(train))
    allX = pdf[list(FEATURE_COLUMNS[:-1]) + ["p"]].to_numpy(dtype=float)
    got = model.transform(prep.transform(daily)).select("forecast").toPandas()["forecast"].to_numpy()
    assert np.allclose(got, [predict(want, x) for x in allX], rtol=1e-12)


def test_median_of_300_missing_900_is_600_and_fills_every_gap(spark):
    df = spark.createDataFrame([(0, 1, 300.0), (4, 0, None), (6, 1, 900.0)],
                               "day_of_week int, promo int, planned_ad_spend_pln double")
    model = Pipeline(stages=[MedianImputer(), WeekdayIndicators()]).fit(df)
    out = model.transform(df).collect()
    assert model.stages[0].getMedian() == 600.0
    assert [r["budget_imputed"] for r in out] == [300.0, 600.0, 900.0]
    assert len(out) == 3


def test_approximate_median_is_opt_in(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 1001)], "planned_ad_spend_pln double")
    exact = MedianImputer().fit(df).getMedian()
    approx = MedianImputer(relativeError=0.001).fit(df).getMedian()
    assert exact == 500.5
    assert abs(approx - 500.5) <= 2


def test_unseen_weekday_gives_all_zero_indicators(spark):
    train = spark.createDataFrame([(0,), (1,), (2,)], "day_of_week int")
    model = WeekdayIndicators().fit(train)
    row = model.transform(spark.createDataFrame([(5,), (1,)], "day_of_week int")).collect()
    assert [row[0][f"dow_{d}"] for d in range(7)] == [0.0] * 7
    assert [row[1][f"dow_{d}"] for d in range(7)] == [0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_forbidden_features_are_named_sorted():
    with pytest.raises(DataCheckError, match=r"\['orders', 'revenue_pln', 'visits'\]"):
        validate_features(["promo", "visits", "revenue_pln", "orders"])
    validate_features(["day_of_week", "promo", "planned_ad_spend_pln"])


def test_baseline_predicts_the_training_median(spark):
    df = spark.createDataFrame([(8.0,), (10.0,), (10.0,), (12.0,), (15.0,), (65.0,)], "orders double")
    model = MedianBaseline().fit(df)
    assert model.getMedian() == 11.0
    assert {r["forecast"] for r in model.transform(df).collect()} == {11.0}


def test_saved_pipeline_reloads_identically_and_absent_model_raises(spark, tmp_path):
    rng = np.random.default_rng(3)
    X, y = made_up_features(rng, 200)
    dow = X[:, 1:8].argmax(axis=1)
    rows = [(int(d), int(p), float(b), float(t)) for d, p, b, t in zip(dow, X[:, 8], X[:, 0], y)]
    df = spark.createDataFrame(rows, "day_of_week int, promo int, planned_ad_spend_pln double, orders double")
    model = Pipeline(stages=[MedianImputer(), WeekdayIndicators(),
                             ExactTreeRegressor(featuresCols=list(FEATURE_COLUMNS), maxDepth=3)]).fit(df)
    path = str(tmp_path / "tree")
    save_model(model, path)
    save_model(model, path)
    again = load_model(spark, path)
    a = [r["forecast"] for r in model.transform(df).collect()]
    b = [r["forecast"] for r in again.transform(df).collect()]
    assert a == b
    assert json.loads(again.stages[-1].getOrDefault("tree")) == json.loads(model.stages[-1].getOrDefault("tree"))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "absent"))


def test_holdout_rows_never_change_the_model(spark):
    rng = np.random.default_rng(11)
    X, y = made_up_features(rng, 300)
    rows = [tuple(float(v) for v in x) + (float(t), "train" if i < 200 else "test") for i, (x, t) in enumerate(zip(X, y))]
    schema = ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", orders double, split string"
    df = spark.createDataFrame(rows, schema)
    changed = df.withColumn("orders", F.when(F.col("split") == "test", F.col("orders") * 10).otherwise(F.col("orders")))
    fit = lambda d: ExactTreeRegressor(featuresCols=list(FEATURE_COLUMNS), maxDepth=3).fit(
        d.filter(F.col("split") == "train")).nodes()
    assert fit(df) == fit(changed)


def test_only_values_near_the_best_threshold_are_compared_one_by_one(spark, monkeypatch):
    """Made-up rows with a step in their orders: few ranges of budgets can hold the best threshold, which is still exact."""
    rng = np.random.default_rng(8)
    budget = rng.permutation(20_000) / 7
    orders = np.where(budget > 1000, 60, 20) + rng.integers(0, 30, len(budget))
    rows = spark.createDataFrame(list(zip(budget.tolist(), orders.tolist())), "budget double, orders long")
    searched, search = [], tree._best_within
    monkeypatch.setattr(tree, "_best_within", lambda rows, places: searched.extend(places) or search(rows, places))
    root = tree.grow_tree(rows, ["budget"], "orders", 1)[1]
    ordered = np.argsort(budget)
    values, left, n = budget[ordered], np.cumsum(orders[ordered])[:-1].astype(float), np.arange(1, len(budget))
    best = np.argmax(left**2 / n + (orders.sum() - left) ** 2 / (len(budget) - n))
    assert root["threshold"] == (values[best] + values[best + 1]) / 2
    assert len(searched) <= 6
