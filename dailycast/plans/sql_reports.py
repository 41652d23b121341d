"""Ten titled reports on the loaded fact table and calendar, run together for a daily overview.

Each report is one of the library's own measures over Spark SQL tables. The result is one long table, so that a single job
can be scheduled, stored and compared from day to day: the report's position and title, and each of its rows as JSON.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.operators import joins as J
from dailycast.operators import reports as R
from dailycast.plans.quality import load_calendar, load_daily_fact

Report = Callable[[DataFrame, DataFrame], DataFrame]


def _with_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    joined = J.left_join_calendar(fact, calendar).drop("cal_date")
    return joined.withColumnsRenamed({"cal_day_of_week": "day_of_week", "cal_is_weekend": "is_weekend"})


def _uncovered_rows(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    return fact.join(calendar, "date", "left_anti").agg(F.count("*").alias("missing_dates_in_calendar"))


def _calendar_preview(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    return _with_weekday(R.first_days(fact), calendar)


REPORTS: dict[str, Report] = {
    "First ten days per series": lambda fact, _: R.first_days(fact),
    "Promotion days": lambda fact, _: R.promo_days(fact),
    "Five days with most orders per series": lambda fact, _: R.top_days(fact),
    "Known and missing targets": lambda fact, _: R.null_counts(fact),
    "Demand with and without promotion": lambda fact, _: R.by_promo(fact),
    "Demand by month": lambda fact, _: R.by_month(fact),
    "Demand by weekday": lambda fact, calendar: R.by_weekday(_with_weekday(fact, calendar)),
    "Fact rows missing from the calendar": _uncovered_rows,
    "First ten days per series with the calendar": _calendar_preview,
    "Rows without a weekday after the join": J.unmatched_rows,
}


def run_reports(fact: DataFrame, calendar: DataFrame, reports: dict[str, Report] = REPORTS) -> DataFrame:
    """``position``, ``title`` and ``row_json`` for every row of every report; empty fields appear as null."""
    parts = []
    for position, (title, report) in enumerate(reports.items(), start=1):
        row = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        parts.append(report(fact, calendar).select(F.lit(position).alias("position"), F.lit(title).alias("title"), row.alias("row_json")))
    return reduce(DataFrame.unionByName, parts)


def sql_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and the calendar, then run the ten reports in their fixed order."""
    return run_reports(load_daily_fact(spark, data_dir), load_calendar(spark, data_dir))
