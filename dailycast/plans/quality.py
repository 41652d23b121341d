"""Data-contract jobs: rule checks on raw uploads, cleaners, the typed loads and the join guards.

Check jobs return their violation table. With ``strict=True`` they raise
``DataCheckError`` instead when the table has rows, which is how the cleaning
job uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from dailycast.functions import parse_date
from dailycast.operators import joins as J
from dailycast.operators import quality as Q
from dailycast.operators import splits as S
from dailycast.operators.checks import DataCheckError, raise_if_any
from dailycast.operators.cleaning import LenientCleaning, StrictCleaning, dedup_counts
from dailycast.operators.contracts import require_schema, schema_problems
from dailycast.plans.daily import checked_daily, computed_once, load_inputs, prepared_outputs
from dailycast.sources.tables import read_calendar, read_uploads, write_table
from dailycast.sources.workspace import ensure_checkpoint_dir, workspace_path
from dailycast.spec import REQUIRED_CALENDAR_COLUMNS, REQUIRED_UPLOAD_COLUMNS, SERIES_KEYS


def _maybe_raise(df: DataFrame, strict: bool, what: str, fmt, order_by=None) -> DataFrame:
    if strict:
        raise_if_any(df, lambda rs: f"{what}: " + "; ".join(fmt(r) for r in rs), order_by=order_by)
    return df


def _series(r) -> str:
    return f"{r['shop_id']}|{r['line_code']}"


# ---------------------------------------------------------------------------
# Raw-upload rule checks
# ---------------------------------------------------------------------------


def promo_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw promo token with its normalised text, 0/1 value and row count."""
    return Q.promo_normalize(read_uploads(spark, data_dir))


def promo_domain_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Promo tokens outside 0, 1 and yes, per series; any such token fails the series."""
    out = Q.promo_domain_check(read_uploads(spark, data_dir))
    return _maybe_raise(out, strict, "promo tokens outside {0, 1, yes}",
                        lambda r: f"{_series(r)} {r['token']!r} x{r['rows']}")


def date_parse_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Raw dates that are not real year-month-day dates, per series."""
    out = Q.date_parse_check(read_uploads(spark, data_dir))
    return _maybe_raise(out, strict, "invalid dates", lambda r: f"{_series(r)} {r['raw_date']!r}")


def date_conflicts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Series days that still have several rows after exact duplicates are removed."""
    out = Q.date_conflicts(read_uploads(spark, data_dir))
    return _maybe_raise(out, strict, "conflicting rows on dates", lambda r: f"{_series(r)} {r['date']}",
                        order_by=["date"])


def numeric_text_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Budget and order values that are text rather than numbers or missing."""
    out = Q.numeric_text_check(read_uploads(spark, data_dir))
    return _maybe_raise(out, strict, "text in numeric columns", lambda r: f"{r['column']}: {r['value']!r}")


def negative_budget_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Negative planned budgets; zero and missing pass."""
    out = Q.negative_budget_check(read_uploads(spark, data_dir))
    return _maybe_raise(out, strict, "negative budgets", lambda r: f"{_series(r)} {r['budget']}")


def target_invalid_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative or fractional order counts become unknown targets with a flag; the row stays."""
    return Q.target_invalid_flag(read_uploads(spark, data_dir))


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeated within a series (numbers by value, all missing forms equal), counted per series."""
    return dedup_counts(read_uploads(spark, data_dir))


def defect_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each defect kind in the raw uploads, per series, kind and column."""
    inputs = load_inputs(spark, data_dir)
    return Q.defect_listing(inputs.uploads, inputs.calendar)


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_days: int = 2) -> DataFrame:
    """How many days after their date uploads arrive, per shop and month; sizes a stream's wait for late rows."""
    uploads = read_uploads(spark, data_dir)
    day = parse_date("date")
    received = F.col("received_at")
    if not isinstance(uploads.schema["received_at"].dataType, TimestampNTZType):
        received = F.to_utc_timestamp(received, spark.conf.get("spark.sql.session.timeZone"))
    rows = uploads.select("shop_id", day.alias("d"), F.datediff(F.to_date(received), day).alias("lag_days"))
    rows = rows.filter(F.col("d").isNotNull())
    return rows.groupBy("shop_id", F.date_format("d", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > late_after_days).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    ).withColumn("late_share", F.col("late_rows") / F.col("rows"))


# ---------------------------------------------------------------------------
# Cleaners and their reports
# ---------------------------------------------------------------------------


def quarantined_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series the strict cleaner rejects, with the first rule each breaks and the rows breaking it.

    Read from the table the cleaning job writes beside the daily table."""
    return spark.read.parquet(prepared_outputs(spark, data_dir).quarantine_path)


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept series: what strict cleaning removed, mapped and flagged (written by the cleaning job)."""
    return spark.read.parquet(prepared_outputs(spark, data_dir).stats_path)


def clean_daily_lenient(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The looser cleaner, written to the workspace; counters are written beside it."""
    cleaning = LenientCleaning(read_uploads(spark, data_dir))
    out = output_path or workspace_path(spark, "daily_lenient")
    with computed_once(cleaning.rows):
        cleaning.counters.write.mode("overwrite").parquet(out + "_counters")
        return write_table(cleaning.cleaned, out)


def before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw uploads against the strictly cleaned table on the headline counts, over the kept series."""
    cleaned = prepared_outputs(spark, data_dir)
    return Q.before_after(read_uploads(spark, data_dir), cleaned.daily, spark.read.parquet(cleaned.stats_path))


def row_expectations(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Facts about the cleaned table taken from the raw uploads, with checked and failed counts."""
    cleaned = prepared_outputs(spark, data_dir)
    out = Q.row_expectations(read_uploads(spark, data_dir), cleaned.daily, spark.read.parquet(cleaned.stats_path))
    return _maybe_raise(out.filter(F.col("failed") > 0) if strict else out, strict, "failed expectations",
                        lambda r: f"{r['expectation']}: {r['failed']}")


def schema_contract(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Empty inputs and missing or forbidden columns, before and after the calendar join."""
    uploads = read_uploads(spark, data_dir)
    calendar = read_calendar(spark, data_dir)
    out = schema_problems(spark, uploads, calendar)
    if out.isEmpty():  # only sound inputs can be joined
        out = schema_problems(spark, uploads, calendar, checked_daily(spark, data_dir))
    return _maybe_raise(out, strict, "schema contract", lambda r: f"{r['stage']} {r['problem']} {r['column']}")


# ---------------------------------------------------------------------------
# Typed loads
# ---------------------------------------------------------------------------

FACT_VIEW = "daily_fact"
CALENDAR_VIEW = "calendar"
FACT_NOT_NULL = ("promo", "visits", "revenue_pln", "orders_invalid")


def load_daily_fact(spark: SparkSession, data_dir: str, output_path: str | None = None,
                    view: str = FACT_VIEW) -> DataFrame:
    """Load the cleaned daily table as a typed fact table and register it as a SQL view.

    Key uniqueness and NOT NULL checks run in one aggregate before anything is
    written, so a failed load leaves the previous table in place."""
    daily = checked_daily(spark, data_dir)
    fact = daily.drop("day_of_week", "split").withColumns({
        "planned_ad_spend_pln": F.nanvl("planned_ad_spend_pln", F.lit(None).cast("double")),
        "orders": F.nanvl("orders", F.lit(None).cast("double")),
        "revenue_pln": F.nanvl("revenue_pln", F.lit(None).cast("double")),
    })
    per_key = fact.groupBy(*SERIES_KEYS, "date").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in FACT_NOT_NULL],
    )
    totals = per_key.agg(
        F.count_if(F.col("n") > 1).alias("repeated"),
        *[F.coalesce(F.sum(f"null_{c}"), F.lit(0)).alias(f"null_{c}") for c in FACT_NOT_NULL],
    ).first()
    problems = []
    if totals["repeated"]:
        problems.append(f"{totals['repeated']} repeated (shop_id, line_code, date) keys")
    problems += [f"{totals[f'null_{c}']} NULL values in {c}" for c in FACT_NOT_NULL if totals[f"null_{c}"]]
    if problems:
        raise DataCheckError("fact table not loaded: " + "; ".join(problems))
    out = output_path or workspace_path(spark, "fact_daily")
    written = write_table(fact, out)
    written.createOrReplaceTempView(view)
    return written


def load_calendar(spark: SparkSession, data_dir: str, output_path: str | None = None,
                  view: str = CALENDAR_VIEW) -> DataFrame:
    """Load the calendar as a typed table with unique dates and integer attributes; register a view."""
    raw = require_schema(read_calendar(spark, data_dir), "calendar", (*REQUIRED_CALENDAR_COLUMNS, "is_weekend"))
    typed = J.validate_calendar(raw)
    out = output_path or workspace_path(spark, "calendar")
    written = write_table(typed, out)
    written.createOrReplaceTempView(view)
    return written


def column_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type, real NULL count and count of the text 'NULL' per fact column."""
    return Q.column_type_audit(load_daily_fact(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Per-series valid target counts and sums: cleaned table against the loaded fact table."""
    fact = load_daily_fact(spark, data_dir)
    out = Q.control_totals(checked_daily(spark, data_dir), fact)
    if strict:
        raise_if_any(out.filter(~F.col("count_match") | ~F.col("sum_match")),
                     lambda rs: "control totals differ for " + ", ".join(_series(r) for r in rs))
    return out


# ---------------------------------------------------------------------------
# Calendar join and its guards
# ---------------------------------------------------------------------------


def _pre_join(spark: SparkSession, data_dir: str):
    """Cleaned rows before the calendar join, for series passing every rule but calendar coverage.

    The guards run several actions over these rows, so they are materialised
    once with a reliable checkpoint in the session's shared checkpoint folder.
    The calendar beside them is typed but not validated: finding its repeated
    dates is the guards' own task."""
    uploads = require_schema(read_uploads(spark, data_dir), "input", REQUIRED_UPLOAD_COLUMNS)
    raw_calendar = require_schema(read_calendar(spark, data_dir), "calendar", REQUIRED_CALENDAR_COLUMNS)
    calendar = J.type_calendar(raw_calendar)
    ensure_checkpoint_dir(spark)
    cleaning = StrictCleaning(uploads, calendar.dropDuplicates(["date"]))
    with computed_once(cleaning.rows):
        return cleaning.pre_join.checkpoint(), calendar


def calendar_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar weekday on every cleaned row, after all join guards pass."""
    rows, cal = _pre_join(spark, data_dir)
    return J.calendar_enrich(rows, cal).select(*SERIES_KEYS, "date", "day_of_week")


def key_uniqueness(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rows, distinct keys and repeated keys on both sides of the calendar join."""
    rows, cal = _pre_join(spark, data_dir)
    out = J.key_uniqueness(rows, cal)
    if strict:
        raise_if_any(out.filter(F.col("repeated_keys") > 0),
                     lambda rs: "repeated join keys: " + "; ".join(f"{r['side']} {list(r['examples'])}" for r in rs))
    return out


def calendar_coverage(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Cleaned rows whose date is missing from the calendar."""
    rows, cal = _pre_join(spark, data_dir)
    out = J.calendar_coverage(rows, cal)
    return _maybe_raise(out, strict, "dates missing from the calendar", lambda r: f"{_series(r)} {r['date']}",
                        order_by=["date"])


def join_reconciliation(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rows and order sums per series before and after the calendar join."""
    rows, cal = _pre_join(spark, data_dir)
    out = J.join_reconciliation(rows, cal)
    if strict:
        raise_if_any(out.filter(~F.col("passed")), lambda rs: "join changed rows or sums for " + ", ".join(
            _series(r) for r in rs))
    return out


def unmatched_rows(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Cleaned rows whose joined weekday is empty."""
    rows, cal = _pre_join(spark, data_dir)
    out = J.unmatched_rows(rows, cal).select(*SERIES_KEYS, "date", "promo", "orders")
    return _maybe_raise(out, strict, "rows without a weekday", lambda r: f"{_series(r)} {r['date']}")


def verify_join_integrity(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Key uniqueness, coverage, row count and order sum checks of the fact-to-calendar join."""
    rows, cal = _pre_join(spark, data_dir)
    out = J.verify_join_integrity(rows, cal)
    if strict:
        raise_if_any(out.filter(~F.col("passed")), lambda rs: "join integrity failed: " + ", ".join(
            r["check"] for r in rs))
    return out


# ---------------------------------------------------------------------------
# Split audits
# ---------------------------------------------------------------------------


def split_overlap(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Dates and series-days present in two splits; all counts must be 0."""
    out = S.split_overlap(checked_daily(spark, data_dir))
    if strict:
        raise_if_any(out.filter((F.col("shared_dates") > 0) | (F.col("shared_keys") > 0)),
                     lambda rs: "splits overlap: " + ", ".join(f"{r['split_a']}/{r['split_b']}" for r in rs))
    return out


def split_order(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Each split must start strictly after the previous one ends."""
    out = S.split_order(checked_daily(spark, data_dir))
    if strict:
        raise_if_any(out.filter(~F.coalesce(F.col("ordered"), F.lit(False))),
                     lambda rs: "splits out of order: " + ", ".join(f"{r['prev_split']}->{r['next_split']}" for r in rs))
    return out


def split_sizes(spark: SparkSession, data_dir: str, expected: dict | None = None,
                require_complete_test: bool = False) -> DataFrame:
    """Rows, labelled rows and series per split, checked against expected counts when given."""
    return S.split_sizes(checked_daily(spark, data_dir), expected=expected, require_complete_test=require_complete_test)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological split by calendar date and each series' rows per split."""
    return S.temporal_split(checked_daily(spark, data_dir).drop("split"))
