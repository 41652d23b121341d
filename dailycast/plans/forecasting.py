"""Forecasting jobs: features, models, evaluation, frozen scoring and the metrics ledger.

Every job starts from the checked daily table written by the cleaning job.
Models are fitted on the labelled training rows only, saved, and scored
through reloaded copies, so holdout rows can never change a forecast.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailycast.ml.features import FEATURE_COLUMNS, validate_features
from dailycast.ml.baseline import per_series_baseline, series_medians
from dailycast.operators import evaluation as E
from dailycast.operators import scoring as SC
from dailycast.operators.checks import DataCheckError
from dailycast.plans import models as M
from dailycast.plans.daily import checked_daily
from dailycast.sources.tables import read_table, write_csv_report
from dailycast.sources.workspace import path_exists, workspace_path
from dailycast.spec import DEFAULT_FEATURES, MODEL_FEATURE_NAMES, SERIES_KEYS

KEYS = list(SERIES_KEYS)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows with the features and target; never visits or revenue."""
    run = M.trained_run(spark, data_dir)
    train = M.training_rows(run.daily)
    return train.select(*KEYS, "date", "day_of_week", "promo", "planned_ad_spend_pln", "orders")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budgets of every split filled with the exact median learned from labelled training rows."""
    run = M.trained_run(spark, data_dir)
    median = run.budget_median
    budget = F.col("planned_ad_spend_pln")
    return run.daily.select(*KEYS, "date", "split", F.coalesce(budget, F.lit(median)).alias("budget_imputed"),
                            budget.isNull().alias("imputed"))


def approx_median_impute(spark: SparkSession, data_dir: str, relative_error: float = 1e-4) -> DataFrame:
    """Opt-in approximate budget median over labelled training rows, for very large training sets."""
    run = M.trained_run(spark, data_dir)
    accuracy = int(round(1.0 / relative_error))
    train = M.training_rows(run.daily)
    return train.agg(F.count("planned_ad_spend_pln").alias("n_values"),
                     F.percentile_approx("planned_ad_spend_pln", 0.5, accuracy).alias("approx_median"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine model features of every row: imputed budget, weekday indicators, promo."""
    run = M.trained_run(spark, data_dir)
    prep = M.PipelineModel(stages=run.models["tree_depth3"].stages[:-1])
    out = prep.transform(run.daily)
    return out.select(*KEYS, "date", "budget_imputed", *FEATURE_COLUMNS[1:-1], F.col("promo").cast("double"))


def median_by_rank(rows: DataFrame, column: str) -> float | None:
    """Exact median found by ranks: a sketch brackets the middle, and only values inside the bracket are ranked; None without values."""
    value = F.col(column)
    sketch = rows.agg(F.count(value).alias("total"), F.percentile_approx(value, [0.499, 0.501], 10_000).alias("ends")).first()
    if not sketch["total"]:
        return None
    low, high = sketch["ends"]
    below = rows.filter(value < low).count()
    inside = rows.filter(value.between(low, high)).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    upto = inside.select("value", (F.sum("n").over(Window.orderBy("value")) + below).alias("upto"))
    middle = upto.agg(F.min(F.when(F.col("upto") * 2 >= sketch["total"], F.col("value"))).alias("lower"),
                      F.min(F.when(F.col("upto") * 2 > sketch["total"], F.col("value"))).alias("upper")).first()
    return (middle["lower"] + middle["upper"]) / 2


def preprocessor_audit(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """Learned median, weekday categories, shape and feature names, against a median found by counting.

    Raises when the two medians differ, unless ``strict`` is off."""
    run = M.trained_run(spark, data_dir)
    learned = M.imputer_of(run.models["tree_depth3"]).getMedian()
    categories = M.weekday_model_of(run.models["tree_depth3"]).getCategories()
    train = M.training_rows(run.daily)
    independent = median_by_rank(train, "planned_ad_spend_pln")
    match = learned == independent
    if strict and not match:
        raise DataCheckError(f"learned median {learned} differs from independent median {independent}")
    return spark.createDataFrame(
        [(float(learned), independent, match, categories, train.count(), len(MODEL_FEATURE_NAMES),
          list(MODEL_FEATURE_NAMES))],
        "learned_median double, independent_median double, medians_match boolean, categories array<int>, "
        "n_rows bigint, n_features int, feature_names array<string>",
    )


def _forecast_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    run = M.trained_run(spark, data_dir)
    wide = M.score_wide(run.daily, run.models, (name,))
    return wide.select(*KEYS, "date", "split", F.col(f"forecast_{name}").alias("forecast"))


def baseline_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row forecast with the exact median training target (the model is saved)."""
    return _forecast_of(spark, data_dir, "baseline_median")


def tree_depth3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row forecast with the depth-3 exact regression tree (the production model, saved)."""
    return _forecast_of(spark, data_dir, "tree_depth3")


def tree_depth5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row forecast with the depth-5 tree (evaluated only, never saved)."""
    return _forecast_of(spark, data_dir, "tree_depth5")


def baseline_median_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series forecast with the median of its own training targets."""
    daily = checked_daily(spark, data_dir)
    medians = series_medians(M.training_rows(daily))
    return per_series_baseline(daily.select(*KEYS, "date", "split"), medians)


def approx_target_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of each series' orders, rank error at most n / accuracy."""
    daily = checked_daily(spark, data_dir)
    q = F.percentile_approx("orders", [0.25, 0.5, 0.75], accuracy)
    agg = daily.groupBy(*KEYS).agg(F.count("orders").alias("n"), q.alias("q"))
    return agg.select(*KEYS, "n", F.col("q")[0].cast("double").alias("p25"), F.col("q")[1].cast("double").alias("p50"),
                      F.col("q")[2].cast("double").alias("p75"))


def approx_split_profile(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows per split with HyperLogLog estimates of distinct series and days."""
    daily = checked_daily(spark, data_dir)
    return daily.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct(*KEYS), rsd).alias("approx_series"),
        F.approx_count_distinct("date", rsd).alias("approx_dates"),
    )


# ---------------------------------------------------------------------------
# Evaluation
# ---------------------------------------------------------------------------


def _wide(spark: SparkSession, data_dir: str, reloaded: bool = True) -> tuple[M.ModelRun, DataFrame]:
    run = M.trained_run(spark, data_dir)
    models = dict(run.models)
    if reloaded:
        models.update(M.load_saved(spark, run.model_root))
    return run, M.score_wide(run.daily, models, M.ALL_MODELS)


def mae_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of every model on every split, unrounded, over rows with a target."""
    _, wide = _wide(spark, data_dir)
    return E.mae_table(M.to_long(wide, M.ALL_MODELS), M.ALL_MODELS).select("model", "split", "evaluated_days", "mae")


def train_and_evaluate_models(spark: SparkSession, data_dir: str, data_version: str = "current") -> DataFrame:
    """Fit the baseline and both trees, prove the saved models reload identically, record train/validation MAE.

    Also overwrites the stored metrics ledger and writes the validation
    forecasts and the five worst validation errors per series."""
    validate_features(DEFAULT_FEATURES)
    run = M.trained_run(spark, data_dir, refit=True)
    _check_roundtrip(spark, run)
    t0 = time.perf_counter()
    wide = M.score_wide(run.daily, {**run.models, **M.load_saved(spark, run.model_root)}, M.ALL_MODELS).persist()
    try:
        mae = E.mae_table(M.to_long(wide, M.ALL_MODELS), M.ALL_MODELS, ("train", "validation")).collect()
        predict_seconds = time.perf_counter() - t0
        rows = [(r["model"], r["split"], None if r["mae"] is None else round(r["mae"], 4), r["evaluated_days"],
                 M.PARAMETERS[r["model"]], data_version,
                 run.fit_seconds[r["model"]] if r["split"] == "train" else None, predict_seconds)
                for r in mae]
        ledger = spark.createDataFrame(
            rows, "model string, split string, mae double, evaluated_days bigint, parameters string, "
                  "data_version string, fit_time_seconds double, predict_time_seconds double",
        ).withColumn("recorded_at", F.current_timestamp())
        E.write_ledger(ledger.select(*E.LEDGER_COLUMNS), workspace_path(spark, "metrics_ledger"))
        reports = workspace_path(spark, "reports")
        write_csv_report(E.validation_predictions(wide), f"{reports}/validation_predictions", single_file=False)
        write_csv_report(E.worst_errors(wide), f"{reports}/validation_errors", single_file=False)
    finally:
        wide.unpersist()
    return spark.createDataFrame([(r[0], r[1], r[2], r[3]) for r in rows],
                                 "model string, split string, mae double, evaluated_days bigint")


def _check_roundtrip(spark: SparkSession, run: M.ModelRun) -> DataFrame:
    out = _roundtrip_table(spark, run)
    failed = [r for r in out.collect() if not r["passed"]]
    if failed:
        raise DataCheckError(f"reloaded models forecast differently: {[r['model'] for r in failed]}")
    return out


def _roundtrip_table(spark: SparkSession, run: M.ModelRun) -> DataFrame:
    """Fitted and reloaded forecasts of every row, computed side by side in one projection (no join)."""
    loaded = M.load_saved(spark, run.model_root)
    rows = run.daily
    for name in M.SAVED_MODELS:
        rows = run.models[name].transform(rows).withColumnRenamed("forecast", f"a_{name}")
        rows = loaded[name].transform(rows).withColumnRenamed("forecast", f"b_{name}")
    aggs = []
    for n in M.SAVED_MODELS:
        a, b = F.col(f"a_{n}"), F.col(f"b_{n}")
        aggs += [F.count_if(a.isNotNull() & b.isNotNull()).alias(f"{n}_n"),
                 F.max(F.when(a.isNull() != b.isNull(), F.lit(float("inf"))).otherwise(F.abs(a - b))).alias(f"{n}_d")]
    r = rows.agg(*aggs).first()
    out = [(n, int(r[f"{n}_n"]), float(r[f"{n}_d"] or 0.0), (r[f"{n}_d"] or 0.0) == 0.0) for n in M.SAVED_MODELS]
    return spark.createDataFrame(out, "model string, rows_compared bigint, max_abs_diff double, passed boolean")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both production models, reload them and compare forecasts on every row."""
    run = M.trained_run(spark, data_dir)
    M.save_models(spark, run)
    return _check_roundtrip(spark, run)


def frozen_median_check(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """The imputation median inside the reloaded tree against the one recorded at training."""
    root = M.trained_run(spark, data_dir).model_root
    saved = M.load_profile(spark, root)["budget_median"]
    loaded = M.imputer_of(M.load_saved(spark, root, ("tree_depth3",))["tree_depth3"]).getMedian()
    passed = saved == loaded
    if strict and not passed:
        raise DataCheckError(f"loaded model median {loaded} differs from the training median {saved}")
    return spark.createDataFrame([(float(saved), float(loaded), passed)],
                                 "saved_median double, loaded_median double, passed boolean")


def validation_predictions(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Per labelled validation day: actual, both forecasts and both errors; written as a headed CSV."""
    _, wide = _wide(spark, data_dir)
    out = E.validation_predictions(wide)
    write_csv_report(out, output_path or workspace_path(spark, "reports", "validation_predictions"), single_file=False)
    return out


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the five validation days with the largest depth-3 error."""
    _, wide = _wide(spark, data_dir)
    return E.worst_errors(wide)


def test_predictions(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Frozen-model forecasts and errors for every labelled test day; written as a headed CSV."""
    _, wide = _wide(spark, data_dir)
    out = E.test_predictions(wide.filter(F.col("split") == "test"))
    write_csv_report(out, output_path or workspace_path(spark, "reports", "test_predictions"), single_file=False)
    return out


def _seed_ledger(spark: SparkSession, data_dir: str, path: str) -> None:
    """Start the stored ledger from the given one where none is stored yet; a stored one stays as it is."""
    if path_exists(spark, path):
        return
    try:
        given = read_table(spark, data_dir, "metrics_ledger")
    except FileNotFoundError:
        return
    E.write_ledger(E.upsert_test_rows(given, given.limit(0)), path)


def evaluate_test_set(spark: SparkSession, data_dir: str, require_complete_targets: bool = False,
                      data_version: str = "current") -> DataFrame:
    """Score the test split with the frozen models, compare them and replace the ledger's test rows."""
    run = M.trained_run(spark, data_dir)
    profile = M.load_profile(spark, run.model_root)
    loaded = M.load_saved(spark, run.model_root)
    loaded_median = M.imputer_of(loaded["tree_depth3"]).getMedian()
    if loaded_median != profile["budget_median"]:
        raise DataCheckError(f"loaded model median {loaded_median} differs from the training median "
                             f"{profile['budget_median']}")
    test = run.daily.filter(F.col("split") == "test")
    if require_complete_targets:
        missing = test.filter(F.col("orders").isNull()).limit(1).count()
        if missing:
            raise DataCheckError("test rows without a target")
    t0 = time.perf_counter()
    wide = M.score_wide(test, loaded, M.SAVED_MODELS)
    write_csv_report(E.test_predictions(wide), workspace_path(spark, "reports", "test_predictions"), single_file=False)
    mae = {r["model"]: r for r in E.mae_table(M.to_long(wide, M.SAVED_MODELS), M.SAVED_MODELS, ("test",)).collect()}
    seconds = time.perf_counter() - t0
    base = mae["baseline_median"]["mae"]
    rows = []
    for name in M.SAVED_MODELS:
        m = mae[name]["mae"]
        diff = None if base is None or m is None else base - m
        pct = None if diff is None or base == 0 else 100.0 * diff / base
        rows.append((name, "test", None if m is None else round(m, 4), mae[name]["evaluated_days"], diff, pct))
    result = spark.createDataFrame(rows, "model string, split string, mae double, evaluated_days bigint, "
                                         "diff_mae double, pct_improvement double")
    new_ledger_rows = result.select(
        "model", "split", "mae", "evaluated_days",
        F.when(F.col("model") == "baseline_median", F.lit(M.PARAMETERS["baseline_median"]))
        .otherwise(F.lit(M.PARAMETERS["tree_depth3"])).alias("parameters"),
        F.lit(data_version).alias("data_version"),
        F.lit(None).cast("double").alias("fit_time_seconds"),
        F.lit(seconds).alias("predict_time_seconds"),
        F.current_timestamp().alias("recorded_at"),
    )
    ledger_path = workspace_path(spark, "metrics_ledger")
    _seed_ledger(spark, data_dir, ledger_path)
    E.replace_ledger_partition(new_ledger_rows, ledger_path)
    return result


def baseline_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the depth-3 tree beats the median baseline on each split."""
    return E.baseline_improvement(mae_by_split(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates' train and validation error, their gap, and the deeper tree's gain."""
    return E.model_comparison(mae_by_split(spark, data_dir))


def holdout_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rise in error from validation to test for the saved models."""
    return E.holdout_degradation(mae_by_split(spark, data_dir))


def mae_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error per weekday for the baseline and the depth-3 tree, with a total row."""
    _, wide = _wide(spark, data_dir)
    return E.mae_by_weekday(wide)


def mae_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the saved models for every series."""
    _, wide = _wide(spark, data_dir)
    return E.mae_by_series(M.to_long(wide, M.SAVED_MODELS))


def metrics_upsert(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Replace every test row of the metrics ledger with the new test results; other rows stay.

    The stored ledger is seeded from the given ledger table when there is none,
    then only its ``split=test`` partition is overwritten, so running twice
    changes nothing and rows added since stay."""
    path = output_path or f"{M.model_root(spark, data_dir)}/ledger"
    result = evaluate_test_set(spark, data_dir)
    new_rows = E.upsert_test_rows(None, result.select("model", "split", "mae", "evaluated_days").withColumns({
        "parameters": F.when(F.col("model") == "baseline_median", F.lit(M.PARAMETERS["baseline_median"]))
        .otherwise(F.lit(M.PARAMETERS["tree_depth3"])),
        "recorded_at": F.current_timestamp(),
    }))
    _seed_ledger(spark, data_dir, path)
    E.replace_ledger_partition(new_rows, path)
    out = spark.read.parquet(path)
    return out.select(*E.LEDGER_COLUMNS)


def reproducibility_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two complete training and scoring runs from scratch, compared per model and split.

    Each run writes one row per labelled day with the forecasts of all models, so the runs are joined once, not per model."""
    forecasts = [f"forecast_{name}" for name in M.ALL_MODELS]
    key = [*KEYS, "date", "split"]

    def one_run(tag: str) -> DataFrame:
        run = M.trained_run(spark, data_dir, reprepare=True)
        wide = M.score_wide(run.daily, {**run.models, **M.load_saved(spark, run.model_root)}, M.ALL_MODELS)
        path = workspace_path(spark, "reproducibility", tag)
        wide.filter(F.col("orders").isNotNull()).select(*key, "orders", *forecasts).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).select(*key, F.struct("orders", *forecasts).alias(tag))

    def compared(name: str) -> Column:
        first, second = F.col(f"first.forecast_{name}"), F.col(f"second.forecast_{name}")
        mae_first, mae_second = F.avg(F.abs(F.col("first.orders") - first)), F.avg(F.abs(F.col("second.orders") - second))
        return F.struct(
            F.lit(name).alias("model"), F.count(first).alias("rows_first"), F.count(second).alias("rows_second"),
            mae_first.alias("mae_first"), mae_second.alias("mae_second"), (mae_second - mae_first).alias("mae_diff"),
            F.max(F.abs(first - second)).alias("max_forecast_diff"),
        )

    both = one_run("first").join(one_run("second"), key, "full")
    per_split = both.groupBy("split").agg(F.array(*map(compared, M.ALL_MODELS)).alias("models")).select("split", F.inline("models"))
    scored = per_split.filter((F.col("split") != "test") | F.col("model").isin(*M.SAVED_MODELS))
    return scored.select("model", "split", "rows_first", "rows_second", "mae_first", "mae_second", "mae_diff", "max_forecast_diff")


# ---------------------------------------------------------------------------
# Forecast requests
# ---------------------------------------------------------------------------


def score_requests(requests: DataFrame, model, median: float, training_max: float) -> DataFrame:
    """Validate and score requests with a frozen pipeline; works on batch and streaming frames alike.

    Raises when requests carry values known only after the day ends."""
    known_later = [c for c in ("orders", "visits", "revenue_pln") if c in requests.columns]
    if known_later:
        raise DataCheckError(f"forecast requests must not have columns {known_later}")
    validate_features(DEFAULT_FEATURES)
    checked = SC.request_checks(requests)
    inputs = SC.model_inputs(checked, median)
    scored = model.transform(inputs)
    return SC.finish_scored(scored, median, training_max)


def frozen_request_model(spark: SparkSession, data_dir: str):
    """The reloaded depth-3 pipeline with its training median and training budget maximum."""
    root = M.trained_run(spark, data_dir).model_root
    profile = M.load_profile(spark, root)
    model = M.load_saved(spark, root, ("tree_depth3",))["tree_depth3"]
    return model, profile["budget_median"], profile["budget_max"]


def score_forecast_requests(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Forecast each request with the frozen depth-3 tree; invalid requests get a reason, no forecast."""
    model, median, training_max = frozen_request_model(spark, data_dir)
    requests = read_table(spark, data_dir, "forecast_requests")
    scored = score_requests(requests, model, median, training_max)
    out = output_path or workspace_path(spark, "scored_requests")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def request_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's budget flagged as rejected, extrapolated, imputed or unparsable."""
    run = M.trained_run(spark, data_dir)
    return SC.request_flags(read_table(spark, data_dir, "forecast_requests"), run.training_max_budget)
