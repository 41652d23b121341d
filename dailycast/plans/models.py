"""Training, freezing and evaluating the forecast models.

One pooled model over all series. The feature preparation (budget median,
weekday indicators) is fitted once on the labelled training rows and shared by
both trees; trees are grown with one distributed pass per level. Fitted models
are saved as Spark ML pipelines in the workspace and scoring always goes
through a reloaded copy.
"""

from __future__ import annotations

import hashlib
import json
import time
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.ml.baseline import MedianBaseline, MedianBaselineModel
from dailycast.ml.features import FEATURE_COLUMNS, MedianImputer, MedianImputerModel, WeekdayIndicators, validate_features
from dailycast.ml.persistence import load_model, save_model
from dailycast.ml.tree import ExactTreeModel, ExactTreeRegressor, predict_expr
from dailycast.operators.checks import DataCheckError
from dailycast.plans.daily import checked_daily, input_stamp
from dailycast.sources.workspace import path_exists, workspace_path
from dailycast.spec import DEFAULT_FEATURES, SERIES_KEYS

TREE_DEPTHS: dict[str, int] = {"tree_depth3": 3, "tree_depth5": 5}
ALL_MODELS: tuple[str, ...] = ("baseline_median", "tree_depth3", "tree_depth5")
SAVED_MODELS: tuple[str, ...] = ("baseline_median", "tree_depth3")
PARAMETERS = {"baseline_median": "strategy=median", "tree_depth3": "max_depth=3", "tree_depth5": "max_depth=5"}


def training_rows(daily: DataFrame) -> DataFrame:
    """Labelled rows of the training split."""
    return daily.filter((F.col("split") == "train") & F.col("orders").isNotNull())


@dataclass
class ModelRun:
    """Fitted models of one training run, with what they learned."""

    daily: DataFrame
    models: dict[str, PipelineModel]
    fit_seconds: dict[str, float]
    profile: dict = field(default_factory=dict)
    model_root: str = ""

    @property
    def budget_median(self) -> float:
        return self.profile["budget_median"]

    @property
    def training_max_budget(self) -> float:
        return self.profile["budget_max"]


def fit_models(daily: DataFrame, features: tuple[str, ...] = DEFAULT_FEATURES,
               depths: dict[str, int] = TREE_DEPTHS, median_relative_error: float = 0.0) -> ModelRun:
    """Fit the baseline and the trees on the labelled training rows of ``daily``."""
    validate_features(features)
    train = training_rows(daily)
    fit_seconds: dict[str, float] = {}

    t0 = time.perf_counter()
    baseline = PipelineModel(stages=[MedianBaseline().fit(train)])
    fit_seconds["baseline_median"] = time.perf_counter() - t0

    t0 = time.perf_counter()
    prep = Pipeline(stages=[MedianImputer(relativeError=median_relative_error), WeekdayIndicators()]).fit(train)
    prep_seconds = time.perf_counter() - t0
    prepared = prep.transform(train)
    models = {"baseline_median": baseline}
    # Greedy growth makes a shallower tree the top of a deeper one, so grow once and cut.
    t0 = time.perf_counter()
    deepest = ExactTreeRegressor(featuresCols=list(FEATURE_COLUMNS), maxDepth=max(depths.values())).fit(prepared)
    tree_seconds = prep_seconds + time.perf_counter() - t0
    for name, depth in depths.items():
        fit_seconds[name] = tree_seconds
        models[name] = PipelineModel(stages=[*prep.stages, deepest.truncated(depth)])

    stats = train.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("planned_ad_spend_pln").isNull()).alias("null_budgets"),
        F.max("planned_ad_spend_pln").alias("budget_max"),
    ).first()
    profile = {
        "rows": int(stats["rows"]),
        "null_budgets": int(stats["null_budgets"]),
        "budget_max": float(stats["budget_max"]) if stats["budget_max"] is not None else float("inf"),
        "target_median": baseline_of(baseline).getMedian(),
        "budget_median": float(imputer_of(models["tree_depth3"] if "tree_depth3" in models else prep).getMedian()),
        "categories": weekday_model_of(prep).getCategories(),
    }
    return ModelRun(daily, models, fit_seconds, profile)


def imputer_of(model: PipelineModel) -> MedianImputerModel:
    return next(s for s in model.stages if isinstance(s, MedianImputerModel))


def weekday_model_of(model: PipelineModel):
    from dailycast.ml.features import WeekdayIndicatorsModel
    return next(s for s in model.stages if isinstance(s, WeekdayIndicatorsModel))


def tree_of(model: PipelineModel) -> ExactTreeModel:
    return next(s for s in model.stages if isinstance(s, ExactTreeModel))


def baseline_of(model: PipelineModel) -> MedianBaselineModel:
    return next(s for s in model.stages if isinstance(s, MedianBaselineModel))


def model_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the models trained on the present input; models of other inputs or versions stay as they are."""
    version = f"{data_dir.rstrip('/')} {input_stamp(spark, data_dir)}"
    tag = hashlib.sha1(version.encode("utf-8")).hexdigest()[:16]
    return workspace_path(spark, "models", tag)


def save_models(spark: SparkSession, run: ModelRun, names: tuple[str, ...] = ALL_MODELS) -> dict[str, str]:
    """Save the chosen models and the training profile they were fitted with, replacing older copies."""
    paths = {}
    for name in names:
        path = f"{run.model_root}/{name}"
        save_model(run.models[name], path)
        paths[name] = path
    profile = spark.createDataFrame([(json.dumps({**run.profile, "fit_seconds": run.fit_seconds}),)], "profile string")
    profile.coalesce(1).write.mode("overwrite").json(f"{run.model_root}/training_profile")
    return paths


def load_saved(spark: SparkSession, root: str, names: tuple[str, ...] = SAVED_MODELS) -> dict[str, PipelineModel]:
    """Reload saved models from ``root``; an absent one raises ``FileNotFoundError``."""
    return {name: load_model(spark, f"{root}/{name}") for name in names}


def load_profile(spark: SparkSession, root: str) -> dict:
    """What the training run learned (medians, budget range, categories), saved beside the models."""
    path = f"{root}/training_profile"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no training profile at {path}")
    return json.loads(spark.read.json(path).first()["profile"])


def score_wide(rows: DataFrame, models: dict[str, PipelineModel], names: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``forecast_<model>`` columns for every model in one projection.

    Tree models share their preparation stages, so the features are computed
    once; each model then contributes one column expression."""
    names = names or tuple(models)
    prep_model = next((models[n] for n in names if n != "baseline_median"), None)
    out = rows
    if prep_model is not None:
        out = PipelineModel(stages=prep_model.stages[:-1]).transform(out)
    cols = {}
    for name in names:
        model = models[name]
        if name == "baseline_median" or any(isinstance(s, MedianBaselineModel) for s in model.stages):
            cols[f"forecast_{name}"] = F.lit(baseline_of(model).getMedian()).cast("double")
        else:
            tree = tree_of(model)
            if imputer_of(model).getMedian() != imputer_of(prep_model).getMedian():
                raise DataCheckError("models scored together must share their feature preparation")
            cols[f"forecast_{name}"] = predict_expr(tree.nodes(), tree.getFeatures())
    return out.withColumns(cols)


def to_long(wide: DataFrame, names: tuple[str, ...], series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """``(keys, date, split, orders, model, forecast)`` from the wide forecast columns."""
    entries = F.array(*[F.struct(F.lit(n).alias("model"), F.col(f"forecast_{n}").alias("forecast")) for n in names])
    return wide.select(*series_keys, "date", "split", "orders", F.inline(entries))


# ---------------------------------------------------------------------------
# Runs shared by the model queries of one session
# ---------------------------------------------------------------------------

_RUNS: dict[tuple, ModelRun] = {}


def trained_run(spark: SparkSession, data_dir: str, refit: bool = False, reprepare: bool = False) -> ModelRun:
    """The training run for the present input: the saved one if there is any, else a new one, which is saved.

    A later application thus scores with the models that an earlier one trained. ``refit`` fits again on the same table,
    ``reprepare`` also cleans the raw uploads again, for a run entirely from scratch."""
    root = model_root(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir, root)
    if not (refit or reprepare) and key in _RUNS:
        return _RUNS[key]
    if not (refit or reprepare) and path_exists(spark, f"{root}/training_profile"):
        profile = load_profile(spark, root)
        seconds = profile.pop("fit_seconds")
        _RUNS[key] = ModelRun(checked_daily(spark, data_dir), load_saved(spark, root, ALL_MODELS), seconds, profile, root)
        return _RUNS[key]
    daily = _fresh_daily(spark, data_dir) if reprepare else checked_daily(spark, data_dir)
    run = fit_models(daily)
    run.model_root = root
    save_models(spark, run)
    _RUNS[key] = run
    return run


def _fresh_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    from dailycast.plans.daily import prepare_daily_splits
    return prepare_daily_splits(spark, data_dir)
