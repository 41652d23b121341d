"""Validating forecast requests and turning them into model inputs.

A request is (date, promo, budget) for one series. Every check is a column
expression, so a bad request gets a status and a reason instead of failing the
batch, and scoring never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.functions import is_missing, is_non_numeric_text, parse_date, parse_number, strip_ws


def request_checks(requests: DataFrame) -> DataFrame:
    """Parsed request fields and the first failed check ('bad_date', 'bad_promo', 'bad_budget', 'negative_budget')."""
    target = parse_date("CAST(`date` AS STRING)")
    promo_text = strip_ws("CAST(`promo` AS STRING)")
    promo = F.when(promo_text.isin("0", "1"), promo_text.cast("int"))
    budget_text = "CAST(`planned_ad_spend_pln` AS STRING)"
    budget = parse_number(budget_text)
    reason = (
        F.when(target.isNull(), F.lit("bad_date"))
        .when(promo.isNull(), F.lit("bad_promo"))
        .when(is_non_numeric_text(budget_text), F.lit("bad_budget"))
        .when(F.coalesce(budget < 0, F.lit(False)), F.lit("negative_budget"))
    )
    return requests.withColumns({
        "target_date": target,
        "req_promo": promo,
        "req_budget": budget,
        "budget_missing": is_missing(budget_text),
        "reason": reason,
    })


def request_flags(requests: DataFrame, training_max: float) -> DataFrame:
    """Budget flags per request: rejected (< 0), extrapolated (above the training maximum), imputed, unparsable."""
    raw = "CAST(`planned_ad_spend_pln` AS STRING)"
    budget = parse_number(raw)
    return requests.select(
        "request_id",
        budget.alias("budget"),
        F.coalesce(budget < 0, F.lit(False)).alias("rejected"),
        F.coalesce(budget > F.lit(training_max), F.lit(False)).alias("extrapolated"),
        is_missing(raw).alias("imputed"),
        is_non_numeric_text(raw).alias("unparsable"),
    )


def model_inputs(checked: DataFrame, median: float) -> DataFrame:
    """Columns the frozen pipeline reads: budget (NULL means impute), weekday (Monday 0) and promo."""
    return checked.withColumns({
        "planned_ad_spend_pln": F.col("req_budget"),
        "day_of_week": F.weekday("target_date"),
        "promo": F.col("req_promo"),
    })


def finish_scored(scored: DataFrame, median: float, training_max: float, forecast_col: str = "forecast") -> DataFrame:
    """Status, budget used and forecast; rejected rows keep what parsed and get no forecast."""
    rejected = F.col("reason").isNotNull()
    status = (
        F.when(rejected, F.lit("rejected"))
        .when(F.col("budget_missing"), F.lit("imputed"))
        .when(F.col("req_budget") > F.lit(training_max), F.lit("extrapolated"))
        .otherwise(F.lit("ok"))
    )
    budget_used = F.when(~rejected, F.coalesce(F.col("req_budget"), F.lit(median)))
    return scored.select(
        "request_id", "shop_id", "line_code", "target_date",
        F.weekday("target_date").alias("day_of_week"),
        F.col("req_promo").alias("promo"),
        budget_used.alias("budget_used"),
        status.alias("status"),
        "reason",
        F.when(~rejected, F.col(forecast_col)).alias("forecast_orders"),
    )
