"""Jobs that watch uploads and released models, and try out changes to the models before they are made."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.functions import parse_date
from dailycast.ml.features import FEATURE_COLUMNS, MedianImputer, MedianImputerModel, WeekdayIndicatorsModel, learned_median, validate_features
from dailycast.ml.history import RecentLevels
from dailycast.ml.persistence import load_model, save_model
from dailycast.ml.tree import ExactTreeModel, ExactTreeRegressor, Growth, grow_trees, predict_expr
from dailycast.operators import evaluation as E
from dailycast.operators.effects import series_effects
from dailycast.operators.monitoring import input_drift, rolling_errors
from dailycast.operators.versions import version_history
from dailycast.plans import models as M
from dailycast.plans.daily import checked_daily, prepared_outputs
from dailycast.sources.current_table import PARTITION_COLS, parse_upload_rows, with_partitions
from dailycast.sources.tables import read_uploads
from dailycast.sources.workspace import workspace_path
from dailycast.spec import DEFAULT_FEATURES, DEFAULT_SPLITS, QUARANTINE_RULES, WEEKDAY_INDICATORS

#: The model columns that each input stands for.
INPUT_COLUMNS = {"day_of_week": WEEKDAY_INDICATORS, "promo": ("promo",), "planned_ad_spend_pln": ("budget_imputed",)}
ALL_SELECTIONS = tuple(s for n in (1, 2, 3) for s in itertools.combinations(DEFAULT_FEATURES, n))


def monitor_forecast_error(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Each series' forecast error over the last 7 and 30 days of every test day, split into under- and overestimated demand.

    Scores with saved models only: those in the folder ``model_root``, where an absent one raises ``FileNotFoundError``, or by
    default those of the training run for the present input."""
    root = model_root or M.trained_run(spark, data_dir).model_root
    models = M.load_saved(spark, root)
    test = checked_daily(spark, data_dir).filter(F.col("split") == "test")
    return rolling_errors(M.score_wide(test, models, M.SAVED_MODELS))


def monitor_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far weekday, promotion and budget have moved from the training data; tells when to retrain."""
    return input_drift(checked_daily(spark, data_dir))


def demand_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate effects of weekday (against Monday), promotion and each budgeted PLN on daily orders, over all series."""
    train = M.training_rows(checked_daily(spark, data_dir))
    median = learned_median(train, "planned_ad_spend_pln")
    terms = {f"day_of_week_{d}": (F.col("day_of_week") == d).cast("double") for d in range(1, 7)}
    terms |= {"promo": F.col("promo"), "planned_ad_spend_pln": F.coalesce("planned_ad_spend_pln", F.lit(median))}
    return spark.createDataFrame(list(series_effects(train, terms, "orders").items()), "term string, effect double")


def daily_version_history(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every version of each series-day with the period it was valid; ``versions.known_at`` gives the table of any moment.

    Rows whose date does not parse are written as they came beside the history."""
    out = output_path or workspace_path(spark, "version_history", uuid.uuid4().hex)
    uploads = read_uploads(spark, data_dir)
    uploads.filter(parse_date("date").isNull()).write.parquet(f"{out}_quarantine")
    history = version_history(parse_upload_rows(uploads).filter(F.col("date").isNotNull()))
    with_partitions(history).repartition(*PARTITION_COLS).write.partitionBy(*PARTITION_COLS).parquet(out)
    return spark.read.parquet(out).select(*history.columns)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and raw rows that the strict cleaner quarantined, per rule.

    Each run's summary is kept with its time in the workspace (``quarantine_summaries``), so that runs can be compared."""
    quarantined = spark.read.parquet(prepared_outputs(spark, data_dir).quarantine_path)
    counts = {r["reason"]: r for r in quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("series"), F.sum("raw_rows").alias("raw_rows")).collect()}
    rows = [(rule, counts[rule]["series"], counts[rule]["raw_rows"]) if rule in counts else (rule, 0, 0) for rule in QUARANTINE_RULES]
    summary = spark.createDataFrame(rows, "reason string, series bigint, raw_rows bigint")
    kept = summary.withColumns({"input": F.lit(data_dir), "summarised_at": F.current_timestamp()})
    kept.coalesce(1).write.mode("append").parquet(workspace_path(spark, "quarantine_summaries"))
    return summary


def _errors(scored: DataFrame, names: tuple[str, ...], splits: tuple[str, ...] = ("train", "validation")) -> DataFrame:
    return E.mae_table(M.to_long(scored, names), names, splits).select("model", "split", "evaluated_days", "mae")


def fit_with_history(daily: DataFrame, prepared: PipelineModel, depth: int = 3) -> PipelineModel:
    """The tree with each series' recent order level as last inputs; ``prepared`` holds the fitted stages before the plain tree."""
    levels = RecentLevels()
    train = M.training_rows(levels.transform(daily)).persist()
    try:
        fills = [MedianImputer(c, f"{c}_filled").fit(train) for c in levels.columns()]
        before = [levels, *prepared.stages, *fills]
        features = [*FEATURE_COLUMNS, *(f"{c}_filled" for c in levels.columns())]
        ready = PipelineModel(stages=before[1:]).transform(train)
        return PipelineModel(stages=[*before, ExactTreeRegressor(featuresCols=features, maxDepth=depth).fit(ready)])
    finally:
        train.unpersist()


def train_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the depth-3 tree with and without the series' recent order level as extra inputs.

    The new model is saved with its preparation beside the production models, which stay as they are."""
    run = M.trained_run(spark, data_dir)
    frozen = run.models["tree_depth3"]
    path = f"{run.model_root}/tree_depth3_history"
    save_model(fit_with_history(run.daily, PipelineModel(stages=frozen.stages[:-1])), path)
    scored = load_model(spark, path).transform(run.daily).withColumnRenamed("forecast", "forecast_tree_depth3_history")
    plain = M.tree_of(frozen)
    scored = scored.withColumn("forecast_tree_depth3", predict_expr(plain.nodes(), plain.getFeatures()))
    return _errors(scored, ("tree_depth3", "tree_depth3_history"))


def compare_feature_sets(spark: SparkSession, data_dir: str, selections: tuple[tuple[str, ...], ...] = ALL_SELECTIONS) -> DataFrame:
    """Errors of the depth-3 tree on every selection of the permitted inputs; all trees are grown together, level by level."""
    validate_features([f for s in selections for f in s])
    unknown = sorted({f for s in selections for f in s} - set(DEFAULT_FEATURES))
    if unknown or not all(selections):
        raise ValueError(f"selections must name some of {list(DEFAULT_FEATURES)}; unknown: {unknown}")
    chosen = {"+".join(f for f in DEFAULT_FEATURES if f in s): tuple(c for f in INPUT_COLUMNS if f in s for c in INPUT_COLUMNS[f]) for s in selections}
    chosen = {name: tuple(c for c in FEATURE_COLUMNS if c in columns) for name, columns in chosen.items()}
    run = M.trained_run(spark, data_dir)
    ready = PipelineModel(stages=run.models["tree_depth3"].stages[:-1]).transform(run.daily)
    trees = grow_trees(M.training_rows(ready), [Growth(columns) for columns in chosen.values()], "orders", 3)
    scored = ready.withColumns({f"forecast_{name}": predict_expr(nodes, list(chosen[name])) for name, nodes in zip(chosen, trees)})
    return _errors(scored, tuple(chosen)).withColumnRenamed("model", "features")


def fit_quarters(daily: DataFrame, starts: list[dt.date], depth: int = 3) -> dict[dt.date, PipelineModel]:
    """For each quarter's first day the production tree trained on all labelled rows before it; all trees are grown together."""
    labelled = daily.filter(F.col("orders").isNotNull())
    before = {start: F.col("date") < F.lit(start) for start in starts}
    medians = {start: learned_median(labelled.filter(before[start]), "planned_ad_spend_pln") for start in starts}
    days = labelled.agg(*(F.collect_set(F.when(before[s], F.col("day_of_week"))) for s in starts)).first()
    ready = labelled.withColumns({name: (F.col("day_of_week") == d).cast("double") for d, name in enumerate(WEEKDAY_INDICATORS)})
    ready = ready.withColumns({f"budget_{i}": F.coalesce("planned_ad_spend_pln", F.lit(medians[s])) for i, s in enumerate(starts)})
    ready = ready.withColumns({f"known_{i}": before[s] for i, s in enumerate(starts)})
    growths = [Growth((f"budget_{i}", *FEATURE_COLUMNS[1:]), f"known_{i}") for i in range(len(starts))]
    models = {}
    for start, seen, nodes in zip(starts, days, grow_trees(ready, growths, "orders", depth)):
        tree = ExactTreeModel(featuresCols=json.dumps(list(FEATURE_COLUMNS)), maxDepth=depth, tree=json.dumps({str(k): v for k, v in sorted(nodes.items())}))
        models[start] = PipelineModel(stages=[MedianImputerModel(median=medians[start]), WeekdayIndicatorsModel(categories=json.dumps(sorted(seen))), tree])
    return models


def retrain_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors per quarter of the frozen production tree and of one retrained on all earlier days; tells whether retraining pays.

    Each retrained model is saved under its quarter; the production model stays in place."""
    run = M.trained_run(spark, data_dir)
    quarter = F.trunc("date", "quarter").alias("start")
    rows = run.daily.filter(F.col("orders").isNotNull())
    starts = [r["start"] for r in rows.select(quarter).filter(F.col("start") > F.lit(DEFAULT_SPLITS.train_end)).distinct().orderBy("start").collect()]
    frozen = M.load_saved(spark, run.model_root, ("tree_depth3",))["tree_depth3"]
    out = []
    for start, model in (fit_quarters(run.daily, starts) if starts else {}).items():
        name = f"{start.year}-Q{(start.month + 2) // 3}"
        path = f"{run.model_root}/quarterly/{name}"
        save_model(model, path)
        own = rows.filter(F.trunc("date", "quarter") == F.lit(start))
        scored = frozen.transform(own).select("orders", *DEFAULT_FEATURES, F.col("forecast").alias("old"))
        scored = load_model(spark, path).transform(scored)
        old, new = (F.avg(F.abs(F.col("orders") - F.col(c))) for c in ("old", "forecast"))
        days, mae_old, mae_new = scored.agg(F.count(F.lit(1)), old, new).first()
        out.append((name, M.tree_of(model).nodes()[1]["n"], days, mae_old, mae_new, mae_old - mae_new))
    return spark.createDataFrame(out, "quarter string, training_rows bigint, evaluated_days bigint, mae_frozen double, mae_retrained double, gain double")
