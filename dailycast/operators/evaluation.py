"""Forecast evaluation: MAE tables, per-day forecasts, error rankings and the metrics ledger.

Forecasts arrive in long form ``(keys..., date, split, orders, model, forecast)``.
Rows without a target are never scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailycast.functions import round_half_even, safe_divide
from dailycast.spec import SERIES_KEYS, SPLITS

LEDGER_COLUMNS = (
    "model", "split", "mae", "evaluated_days", "parameters", "data_version", "fit_time_seconds",
    "predict_time_seconds", "recorded_at",
)


def abs_error():
    return F.abs(F.col("orders") - F.col("forecast"))


def mae_table(forecasts: DataFrame, models: tuple[str, ...], splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """Evaluated rows and MAE per (model, split); every pair appears, NULL MAE when nothing was scored."""
    spark = forecasts.sparkSession
    grid = spark.createDataFrame([(m, s) for m in models for s in splits], "model string, split string")
    agg = forecasts.filter(F.col("orders").isNotNull()).groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("evaluated_days"), F.avg(abs_error()).alias("mae"))
    return grid.join(F.broadcast(agg), ["model", "split"], "left").select(
        "model", "split", F.coalesce("evaluated_days", F.lit(0)).cast("bigint").alias("evaluated_days"), "mae")


def mae_pivot(mae: DataFrame, models: tuple[str, ...], splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """One row per model with one MAE column per split."""
    return mae.groupBy("model").pivot("split", list(splits)).agg(F.first("mae")).filter(F.col("model").isin(*models))


def baseline_improvement(mae: DataFrame, baseline: str = "baseline_median", tree: str = "tree_depth3",
                         splits: tuple[str, ...] = SPLITS) -> DataFrame:
    spark = mae.sparkSession
    names = spark.createDataFrame([(s,) for s in splits], "split string")
    b = mae.filter(F.col("model") == baseline).select("split", F.col("mae").alias("baseline_mae"))
    t = mae.filter(F.col("model") == tree).select("split", F.col("mae").alias("tree_mae"))
    out = names.join(b, "split", "left").join(t, "split", "left")
    diff = F.col("baseline_mae") - F.col("tree_mae")
    return out.select("split", "baseline_mae", "tree_mae", diff.alias("diff_mae"),
                      safe_divide(100 * diff, F.col("baseline_mae")).alias("pct_improvement"))


def model_comparison(mae: DataFrame, models: tuple[str, ...] = ("baseline_median", "tree_depth3", "tree_depth5"),
                     reference: str = "tree_depth3", deeper: str = "tree_depth5") -> DataFrame:
    wide = mae_pivot(mae, models, ("train", "validation"))
    ref = wide.filter(F.col("model") == reference).select(F.col("validation").alias("ref_validation"))
    out = wide.crossJoin(F.broadcast(ref))
    return out.select(
        "model",
        F.col("train").alias("train_mae"),
        F.col("validation").alias("validation_mae"),
        (F.col("validation") - F.col("train")).alias("gap"),
        F.when(F.col("model") == deeper, F.col("ref_validation") - F.col("validation")).alias("gain_over_depth3"),
    )


def holdout_degradation(mae: DataFrame, models: tuple[str, ...] = ("baseline_median", "tree_depth3")) -> DataFrame:
    wide = mae_pivot(mae, models, ("validation", "test"))
    rise = F.col("test") - F.col("validation")
    return wide.select(
        "model", F.col("validation").alias("validation_mae"), F.col("test").alias("test_mae"),
        rise.alias("rise"), safe_divide(100 * rise, F.col("validation")).alias("pct_rise"),
    )


def mae_by_weekday(wide: DataFrame, baseline: str = "forecast_baseline_median",
                   tree: str = "forecast_tree_depth3") -> DataFrame:
    """Validation MAE per weekday and a total row (weekday NULL), from a grouping rollup."""
    rows = wide.filter((F.col("split") == "validation") & F.col("orders").isNotNull())
    agg = rows.rollup("day_of_week").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("orders") - F.col(baseline))).alias("baseline_mae"),
        F.avg(F.abs(F.col("orders") - F.col(tree))).alias("tree_mae"),
    )
    return agg.select("day_of_week", "days", "baseline_mae", "tree_mae",
                      (F.col("baseline_mae") - F.col("tree_mae")).alias("difference"))


def mae_by_series(forecasts: DataFrame, split: str = "test", series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    rows = forecasts.filter((F.col("split") == split) & F.col("orders").isNotNull())
    return rows.groupBy(*series_keys, "model").agg(
        F.count(F.lit(1)).alias("days"), F.avg(abs_error()).alias("mae"), F.avg("orders").alias("mean_orders"))


def validation_predictions(wide: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS,
                           baseline: str = "forecast_baseline_median", tree: str = "forecast_tree_depth3") -> DataFrame:
    """Per validation day: actual, both forecasts and both errors; tree forecast and errors to 2 places."""
    rows = wide.filter((F.col("split") == "validation") & F.col("orders").isNotNull())
    return rows.select(
        *series_keys, "date",
        F.col("orders").alias("actual_orders"),
        F.col(baseline).alias("predicted_orders_baseline"),
        round_half_even(tree, 2).alias("predicted_orders_tree"),
        round_half_even(F.abs(F.col("orders") - F.col(baseline)), 2).alias("abs_error_baseline"),
        round_half_even(F.abs(F.col("orders") - F.col(tree)), 2).alias("abs_error_tree"),
    )


def worst_errors(wide: DataFrame, k: int = 5, series_keys: tuple[str, ...] = SERIES_KEYS,
                 tree: str = "forecast_tree_depth3") -> DataFrame:
    """Per series, the ``k`` validation days with the largest rounded tree error; ties to the earlier date."""
    rows = wide.filter((F.col("split") == "validation") & F.col("orders").isNotNull()).withColumn(
        "abs_error_tree", round_half_even(F.abs(F.col("orders") - F.col(tree)), 2))
    w = Window.partitionBy(*series_keys).orderBy(F.col("abs_error_tree").desc(), F.col("date"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        *series_keys, "rank", "date", "day_of_week", "promo", "planned_ad_spend_pln",
        F.col("orders").alias("actual_orders"),
        round_half_even(tree, 2).alias("predicted_orders_tree"),
        "abs_error_tree",
    )


def test_predictions(wide: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS,
                     baseline: str = "forecast_baseline_median", tree: str = "forecast_tree_depth3") -> DataFrame:
    """Per labelled test day: forecasts and errors from unrounded forecasts, all to 4 places."""
    rows = wide.filter((F.col("split") == "test") & F.col("orders").isNotNull())
    return rows.select(
        *series_keys, "date",
        round_half_even("orders", 4).alias("orders"),
        round_half_even(baseline, 4).alias("baseline_pred"),
        round_half_even(tree, 4).alias("tree_pred"),
        round_half_even(F.abs(F.col("orders") - F.col(baseline)), 4).alias("baseline_abs_error"),
        round_half_even(F.abs(F.col("orders") - F.col(tree)), 4).alias("tree_abs_error"),
    )


def upsert_test_rows(ledger: DataFrame | None, new_rows: DataFrame, split: str = "test") -> DataFrame:
    """Every ledger row outside ``split`` (repeats kept) plus the new rows; idempotent."""
    new = new_rows.select(*[F.col(c) if c in new_rows.columns else F.lit(None).alias(c) for c in LEDGER_COLUMNS])
    new = new.select(
        F.col("model").cast("string"), F.col("split").cast("string"), F.col("mae").cast("double"),
        F.col("evaluated_days").cast("bigint"), F.col("parameters").cast("string"),
        F.col("data_version").cast("string"), F.col("fit_time_seconds").cast("double"),
        F.col("predict_time_seconds").cast("double"), F.col("recorded_at").cast("timestamp"),
    )
    if ledger is None:
        return new
    kept = ledger.filter(F.col("split").isNull() | (F.col("split") != split)).select(*LEDGER_COLUMNS)
    kept = kept.select(*[kept[c].cast(new.schema[c].dataType).alias(c) for c in LEDGER_COLUMNS])
    return kept.unionByName(new)


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Replace the whole stored ledger, partitioned by split."""
    ledger.write.mode("overwrite").partitionBy("split").parquet(path)


def replace_ledger_partition(new_rows: DataFrame, path: str) -> None:
    """Replace only the partitions present in ``new_rows`` (dynamic partition overwrite)."""
    (new_rows.select(*LEDGER_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("split").parquet(path))
