"""Jobs for those who plan with the forecasts: how demand grows, what the model says and why, and how far it can be trusted."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.functions import round_half_even
from dailycast.ml.linear import fit_linear
from dailycast.ml.persistence import load_model, save_model
from dailycast.ml.rules import tree_rules
from dailycast.ml.series_models import MODEL, as_array, fit_series, forecast_by
from dailycast.ml.tree import route
from dailycast.operators import evaluation as E
from dailycast.operators.growth import yearly_growth
from dailycast.operators.ranges import usual_errors, with_range
from dailycast.plans import models as M
from dailycast.plans.daily import checked_daily
from dailycast.plans.forecasting import score_requests
from dailycast.sources.tables import read_table, write_csv_report
from dailycast.sources.workspace import workspace_path
from dailycast.spec import DEFAULT_FEATURES, SERIES_KEYS

#: Models that a series can get, the simpler ones first: they win ties.
CANDIDATES = ("median", "pooled", "own")


def _production(spark: SparkSession, data_dir: str, model_root: str | None) -> tuple[PipelineModel, str]:
    """The saved depth-3 tree and its folder: ``model_root``, or that of the training run for the present input."""
    root = model_root or M.trained_run(spark, data_dir).model_root
    return M.load_saved(spark, root, ("tree_depth3",))["tree_depth3"], root


def _scored_requests(spark: SparkSession, data_dir: str, model: PipelineModel, root: str) -> DataFrame:
    profile = M.load_profile(spark, root)
    return score_requests(read_table(spark, data_dir, "forecast_requests"), model, profile["budget_median"], profile["budget_max"])


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_daily(spark, data_dir).filter(F.col("orders").isNotNull())


def demand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's orders against the same weekdays a year before, for all shops and by country, category and shop."""
    return yearly_growth(checked_daily(spark, data_dir), read_table(spark, data_dir, "shops"))


def explain_production_tree(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """The rules of the saved depth-3 tree in plain terms, each with the days it covers and its error on them.

    A missing budget counts as the training median. An absent model raises ``FileNotFoundError``."""
    model, _ = _production(spark, data_dir, model_root)
    tree = M.tree_of(model)
    rows = PipelineModel(stages=model.stages[:-1]).transform(_labelled(spark, data_dir)).withColumn("leaf", route(tree.nodes(), tree.getFeatures()))
    rules = tree_rules(tree.nodes(), tree.getFeatures(), M.weekday_model_of(model).getCategories())
    forecast = F.element_at(F.create_map(*(F.lit(v) for r in rules for v in (r.leaf, r.forecast))), F.col("leaf"))
    miss = F.abs(F.col("orders") - forecast)
    in_split = {s: F.when(F.col("split") == s, miss) for s in ("train", "validation")}
    found = {r["leaf"]: r[1:] for r in rows.groupBy("leaf").agg(*(f(m) for m in in_split.values() for f in (F.count, F.avg))).collect()}
    out = [(i, r.budget_above, r.budget_at_most, r.weekdays, r.promo, r.forecast, *found.get(r.leaf, (0, None, 0, None))) for i, r in enumerate(rules, 1)]
    return spark.createDataFrame(out, "rule bigint, budget_above double, budget_at_most double, weekdays array<int>, promo array<int>, forecast double, "
                                      "training_days bigint, training_mae double, validation_days bigint, validation_mae double")


def forecast_ranges(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """For each valid request the range that its orders should fall into nine times out of ten, from its series' errors.

    How many test days fell into ranges made the same way is reported in the workspace (``reports/forecast_range_coverage``)."""
    model, root = _production(spark, data_dir, model_root)
    scored = model.transform(_labelled(spark, data_dir).filter("split IN ('validation', 'test')"))
    errors = usual_errors(scored.filter("split = 'validation'"))
    days = with_range(scored.filter("split = 'test'"), errors, "forecast")
    coverage = days.agg(F.count(F.lit(1)).alias("test_days"), F.count("low").alias("days_with_range"), F.count_if(F.col("orders").between(F.col("low"), F.col("high"))).alias("days_within"))
    write_csv_report(coverage, workspace_path(spark, "reports", "forecast_range_coverage"))
    requests = _scored_requests(spark, data_dir, model, root).filter("status <> 'rejected'")
    return with_range(requests, errors, "forecast_orders").select("request_id", *SERIES_KEYS, "forecast_orders", "error_days", "low", "high")


def reconcile_forecasts(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Forecasts given for requests against the orders that came in, with the error split in two.

    ``plan_error`` comes from a promotion or budget that changed after the request, ``model_error`` from the model itself."""
    model, root = _production(spark, data_dir, model_root)
    requests = _scored_requests(spark, data_dir, model, root).filter("status <> 'rejected'")
    final = model.transform(_labelled(spark, data_dir)).select(*SERIES_KEYS, F.col("date").alias("target_date"), "split", "orders", F.col("forecast").alias("forecast_final"))
    given, final_forecast, orders = F.col("forecast_orders"), F.col("forecast_final"), F.col("orders").cast("double")
    return requests.select("request_id", *SERIES_KEYS, "target_date", given).join(final, [*SERIES_KEYS, "target_date"]).select(
        "request_id", *SERIES_KEYS, "target_date", "split", orders.alias("orders"), given, final_forecast,
        (orders - given).alias("error"), (final_forecast - given).alias("plan_error"), (orders - final_forecast).alias("model_error"))


def forecast_beyond_range(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """Linear forecasts, beside the tree's, for requests with a larger budget than any in training, where the tree stays flat.

    The linear model is saved with its preparation beside the production models. Its errors and the tree's are reported in
    the workspace (``reports/linear_forecast_errors``)."""
    tree, root = _production(spark, data_dir, None)
    daily = _labelled(spark, data_dir)
    save_model(fit_linear(M.training_rows(daily), PipelineModel(stages=tree.stages[:-1]), penalty), f"{root}/linear")
    linear = load_model(spark, f"{root}/linear")
    both = tree.transform(daily).select(*SERIES_KEYS, "date", "split", "orders", *DEFAULT_FEATURES, F.col("forecast").alias("forecast_tree_depth3"))
    both = linear.transform(both).withColumnRenamed("forecast", "forecast_linear")
    names = ("linear", "tree_depth3")
    write_csv_report(E.mae_table(M.to_long(both, names), names, ("train", "validation")), workspace_path(spark, "reports", "linear_forecast_errors"))
    beyond = _scored_requests(spark, data_dir, tree, root).filter("status = 'extrapolated'")
    return linear.transform(beyond.withColumn("planned_ad_spend_pln", F.col("budget_used"))).select(
        "request_id", "budget_used", F.col("forecast_orders").alias("tree_forecast"), F.col("forecast").alias("linear_forecast"))


def choose_model_per_series(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """For each series the model with the smallest validation error: its median, the pooled tree, or a tree of its own.

    Test days show what the choice is worth, and don't affect it. The chosen models are saved with their median budgets in the
    table ``series_models`` beside the production models; ``series_models.forecast_by('model')`` scores rows joined with it."""
    production, root = _production(spark, data_dir, model_root)
    daily = _labelled(spark, data_dir)
    nodes = [None if n is None else F.struct(*map(F.lit, n)) for n in as_array(M.tree_of(production).nodes())]
    pooled = F.struct(F.lit(M.imputer_of(production).getMedian()), F.array(*(F.lit(None) if n is None else n for n in nodes))).cast(MODEL)
    models = fit_series(M.training_rows(daily)).withColumn("pooled", pooled)
    later = daily.filter("split IN ('validation', 'test')").join(models, list(SERIES_KEYS))
    missed = later.select(*SERIES_KEYS, "split", "training_days", *CANDIDATES, *(F.abs(F.col("orders") - forecast_by(c)).alias(f"miss_{c}") for c in CANDIDATES))

    def days(split: str) -> Column:
        return F.count_if(F.col("split") == split).alias(f"{split}_days")

    def mae(split: str, c: str, name: str) -> Column:
        return F.avg(F.when(F.col("split") == split, F.col(f"miss_{c}"))).alias(name)

    errors = missed.groupBy(*SERIES_KEYS).agg(
        *(F.first(c).alias(c) for c in ("training_days", *CANDIDATES)), days("validation"), days("test"),
        *(mae("validation", c, f"mae_{c}") for c in CANDIDATES), *(mae("test", c, f"test_mae_{c}") for c in CANDIDATES),
    ).filter("validation_days > 0")
    rounded = {c: round_half_even(f"mae_{c}", 4) for c in CANDIDATES}
    least = F.least(*rounded.values())

    def of_chosen(prefix: str) -> Column:
        return F.coalesce(*(F.when(F.col("chosen") == c, F.col(f"{prefix}{c}")) for c in CANDIDATES))

    result = errors.withColumn("chosen", F.coalesce(*(F.when(rounded[c] == least, c) for c in CANDIDATES))).select(
        *SERIES_KEYS, "training_days", "validation_days", *(f"mae_{c}" for c in CANDIDATES), "chosen", "test_days",
        of_chosen("test_mae_").alias("test_mae_chosen"), "test_mae_pooled", of_chosen("").alias("model"))
    result.write.mode("overwrite").parquet(f"{root}/series_models")
    return spark.read.parquet(f"{root}/series_models").drop("model")
