"""Report jobs over the checked daily table, one function per report.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected except where a check must raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.operators import reports as R
from dailycast.operators.checks import DataCheckError, raise_if_any
from dailycast.plans.daily import checked_daily
from dailycast.sources.tables import read_table, write_csv_report
from dailycast.sources.workspace import workspace_path


def by_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per series with and without promotion."""
    return R.by_promo(checked_daily(spark, data_dir))


def by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per series and calendar month."""
    return R.by_month(checked_daily(spark, data_dir))


def by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per series and calendar weekday; which weekday sells most."""
    return R.by_weekday(checked_daily(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, known and missing targets per series; missing is never zero."""
    return R.null_counts(checked_daily(spark, data_dir))


def null_aware_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, non-NULL count and mean side by side per series and numeric column."""
    return R.null_aware_mean(checked_daily(spark, data_dir))


def describe_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean and exact median of each series' target."""
    return R.describe_measure(checked_daily(spark, data_dir))


def outlier_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each series' largest order count moves its min, max, mean and median."""
    return R.outlier_sensitivity(checked_daily(spark, data_dir))


def monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month, plus a total: measures, missing days, lowest and highest day."""
    return R.monthly_extremes(checked_daily(spark, data_dir))


def promo_months_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with at least five promotion days with known orders, and their mean."""
    return R.promo_months_having(checked_daily(spark, data_dir))


def group_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion against none, Saturday against Monday: difference, ratio and % uplift."""
    return R.group_uplift(checked_daily(spark, data_dir))


def weighted_mean_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday group sums against the total; weighted mean against the mean of means."""
    return R.weighted_mean_check(checked_daily(spark, data_dir))


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets of all series in eleven bins of width 10 from 30 to 140, with shares and the modal bin."""
    return R.target_histogram(checked_daily(spark, data_dir))


def series_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a row inside each series' span, and the longest gap."""
    return R.series_date_gaps(checked_daily(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series in date order with gaps and unknown targets kept; the data behind line charts."""
    return R.daily_series(checked_daily(spark, data_dir))


def first_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten earliest days of each series with promo and orders."""
    return R.first_days(checked_daily(spark, data_dir), 10)


def calendar_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten earliest days of each series with the calendar's weekday and weekend flag."""
    from dailycast.plans.daily import load_inputs
    from dailycast.operators.joins import left_join_calendar
    daily = checked_daily(spark, data_dir)
    cal = load_inputs(spark, data_dir).calendar
    first = R.first_days(daily, 10)
    joined = left_join_calendar(first, cal)
    return joined.select("shop_id", "line_code", "rank", "date", "promo", "orders",
                         F.col("cal_day_of_week").alias("day_of_week"), F.col("cal_is_weekend").alias("is_weekend"))


def top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' five days with most orders; ties to the earlier date."""
    return R.top_days(checked_daily(spark, data_dir), 5)


def promo_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion days of every series."""
    return R.promo_days(checked_daily(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, series, date range, targets, budgets and category values."""
    return R.dataset_profile(checked_daily(spark, data_dir))


def group_domain_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Each series must have exactly the promo groups 0 and 1; with ``strict`` a failing series raises."""
    out = R.group_domain_check(checked_daily(spark, data_dir))
    if strict:
        raise_if_any(out.filter(~F.col("passed")),
                     lambda rs: "promo groups are not exactly {0, 1} for series " + ", ".join(
                         f"{r['shop_id']}|{r['line_code']} {list(r['groups'])}" for r in rs),
                     order_by=["shop_id", "line_code"])
    return out


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series with its shop's name, country and category and its demand totals."""
    return R.series_summary(checked_daily(spark, data_dir), read_table(spark, data_dir, "shops"))


def export_summary_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pooled promo, month and weekday summaries, labelled and rounded; one CSV per report.

    The promo report is exported only if exactly the groups 0 and 1 occur."""
    daily = checked_daily(spark, data_dir)
    summaries = R.pooled_summaries(daily)
    groups = sorted(r["promo"] for r in daily.select("promo").distinct().collect())
    if groups != [0, 1]:
        raise DataCheckError(f"promo groups must be exactly [0, 1], found {groups}")
    out = output_dir or workspace_path(spark, "reports")
    for report in ("by_promo", "by_month", "by_weekday"):
        part = summaries.filter(F.col("report") == report).drop("report").orderBy("grupa")
        write_csv_report(part, f"{out}/{report}")
    return spark.read.option("header", True).schema(
        "grupa string, total_days bigint, valid_orders_days bigint, sum_orders double, avg_orders double"
    ).csv([f"{out}/{r}" for r in ("by_promo", "by_month", "by_weekday")]).withColumn(
        "report", F.regexp_extract(F.input_file_name(), r"/(by_promo|by_month|by_weekday)/", 1)
    ).select("report", "grupa", "total_days", "valid_orders_days", "sum_orders", "avg_orders")
