"""Strict and lenient cleaning of raw daily uploads, one series at a time.

Plan shape (strict cleaner):

1. Canonicalise each raw row: numbers by value, every missing form as NULL.
2. Bring the rows of each series-day together in the plan's one large shuffle
   and deduplicate them there with a ``groupBy`` over the canonical row. No task
   holds a hash table of all distinct rows in its part of the input, and a series
   holding a third of all rows still spreads over many tasks.
3. Look up each day in the calendar; Spark chooses the join by its size.
4. Count rows per series-day with a window that needs no further shuffle.
5. One aggregate per series yields every rule's violation count, the
   quarantine reason and the cleaning counters at once.
6. A semi-join keeps the rows of series that pass; adaptive execution turns it
   into a broadcast join when the series table is small and splits skewed
   partitions when it is not.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailycast.functions import (
    is_fractional,
    missing_or,
    normalize_token,
    parse_date,
    promo_value,
    strip_ws,
)
from dailycast.functions.text import missing_stripped_sql, number_stripped_sql
from dailycast.operators.joins import calendar_lookup
from dailycast.spec import NUMERIC_FIELDS, QUARANTINE_RULES, SERIES_KEYS


def num_col(field: str) -> str:
    return f"{field}__num"


def txt_col(field: str) -> str:
    return f"{field}__txt"


def canonical_columns(series_keys: tuple[str, ...] = SERIES_KEYS) -> list[str]:
    cols = list(series_keys) + ["date_key", "promo_key"]
    for f in NUMERIC_FIELDS:
        cols += [num_col(f), txt_col(f)]
    return cols


def canonicalize(uploads: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS, keep: tuple[str, ...] = ()) -> DataFrame:
    """The row in the form used for equality.

    Date and promo compare as raw text; the four numeric fields compare by
    value when they parse as numbers and as raw text otherwise; NULL, blank and
    'nan' in any case are all the same missing value. Each numeric field is
    stripped once and tested once; the two projections stay separate because
    the tests are used twice. ``keep`` (of date and promo) stays as raw text too."""
    stripped = uploads.select(
        *[F.col(k) for k in series_keys], "date", "promo",
        *[c for f in NUMERIC_FIELDS for c in (F.col(f), strip_ws(f).alias(f"{f}__s"))],
    )
    tested = stripped.select(
        *[F.col(k) for k in series_keys],
        missing_or("date").alias("date_key"),
        missing_or("promo").alias("promo_key"),
        *keep,
        *[c for f in NUMERIC_FIELDS for c in (
            F.col(f), F.col(f"{f}__s"),
            F.expr(missing_stripped_sql(f"{f}__s")).alias(f"{f}__m"),
            F.coalesce(F.expr(number_stripped_sql(f"{f}__s")), F.lit(False)).alias(f"{f}__n"),
        )],
    )
    cols: list[Column] = [F.col(k) for k in (*series_keys, "date_key", "promo_key", *keep)]
    for f in NUMERIC_FIELDS:
        missing, number = F.col(f"{f}__m"), F.col(f"{f}__n")
        cols.append(F.when(~missing & number, F.col(f"{f}__s").try_cast("double")).alias(num_col(f)))
        cols.append(F.when(~missing & ~number, F.col(f)).alias(txt_col(f)))
    return tested.select(*cols)


def deduplicate(uploads: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """One row per distinct canonical row, with its ``date`` (NULL if not real) and ``copies`` = how often it occurred.

    Rows are partitioned by series and ``day``, which numbers real dates; a row without one has a hash in its place, so that
    many rows of one series with bad dates spread over the tasks."""
    columns = canonical_columns(series_keys)
    dated = canonicalize(uploads, series_keys).withColumn("date", parse_date("date_key"))
    dated = dated.withColumn("day", F.coalesce(F.unix_date("date").cast("bigint"), F.xxhash64(*columns)))
    return dated.repartition(*series_keys, "day").groupBy(*columns, "date", "day").agg(F.count(F.lit(1)).alias("copies"))


def with_parsed_fields(distinct: DataFrame) -> DataFrame:
    """Typed values and per-row rule flags on deduplicated rows."""
    orders = F.col(num_col("orders"))
    budget = F.col(num_col("planned_ad_spend_pln"))
    return (
        distinct.withColumn("promo_token", normalize_token("promo_key"))
        .withColumn("promo", promo_value("promo_key"))
        .withColumn("orders_negative", F.coalesce(orders < 0, F.lit(False)))
        .withColumn("orders_fractional", F.coalesce(is_fractional(orders), F.lit(False)))
        .withColumn("bad_promo_domain", F.col("promo").isNull())
        .withColumn("bad_date_format", F.col("date").isNull())
        .withColumn("bad_budget_text", F.col(txt_col("planned_ad_spend_pln")).isNotNull())
        .withColumn("bad_budget_negative", F.coalesce(budget < 0, F.lit(False)))
        .withColumn("bad_orders_text", F.col(txt_col("orders")).isNotNull())
    )


def cleaned_values(df: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS, extra: list | None = None) -> DataFrame:
    """The typed output columns of a cleaned daily row."""
    invalid = F.col("orders_negative") | F.col("orders_fractional")
    return df.select(
        *[F.col(k) for k in series_keys],
        F.col("date"),
        F.col("promo").cast("int").alias("promo"),
        F.col(num_col("planned_ad_spend_pln")).alias("planned_ad_spend_pln"),
        F.when(~invalid, F.col(num_col("orders"))).alias("orders"),
        F.col(num_col("visits")).try_cast("bigint").alias("visits"),
        F.col(num_col("revenue_pln")).alias("revenue_pln"),
        F.when(invalid, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("orders_invalid"),
        *(extra or []),
    )


def _first_reason(counts: dict[str, Column]) -> Column:
    expr = None
    for rule in QUARANTINE_RULES:
        cond = counts[rule] > 0
        expr = F.when(cond, F.lit(rule)) if expr is None else expr.when(cond, F.lit(rule))
    return expr


@dataclass
class StrictCleaning:
    """Lazy results of the strict cleaner over one uploads table.

    ``rows``: deduplicated rows with parsed values, flags and calendar lookup.
    ``series``: one row per series with rule counts, reason and counters.
    ``pre_join``: cleaned rows of the series passing every rule but calendar coverage.
    ``kept``: cleaned rows of the series passing every rule (still without weekday).
    """

    uploads: DataFrame
    calendar: DataFrame
    series_keys: tuple[str, ...] = SERIES_KEYS

    @cached_property
    def rows(self) -> DataFrame:
        parsed = with_parsed_fields(deduplicate(self.uploads, self.series_keys))
        looked_up = calendar_lookup(parsed, self.calendar)
        day = Window.partitionBy(*self.series_keys, "day")
        return (
            looked_up.withColumn("day_rows", F.count(F.lit(1)).over(day))
            .withColumn("bad_date_conflict", F.col("date").isNotNull() & (F.col("day_rows") > 1))
            .withColumn("bad_calendar_coverage", F.col("date").isNotNull() & ~F.col("in_calendar"))
            .drop("date_key", "promo_key", "day", "in_calendar", "cal_is_weekend", *map(txt_col, NUMERIC_FIELDS))
        )

    @cached_property
    def series(self) -> DataFrame:
        counts = {rule: F.count_if(F.col(f"bad_{rule}")) for rule in QUARANTINE_RULES}
        aggs = [F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("kept_rows")]
        aggs += [c.alias(f"n_{rule}") for rule, c in counts.items()]
        orders = F.col(num_col("orders"))
        invalid = F.col("orders_negative") | F.col("orders_fractional")
        aggs += [
            F.count_if(F.col("promo_token") == "yes").alias("yes_promo"),
            F.count_if(F.col("orders_negative")).alias("negative_orders"),
            F.count_if(F.col("orders_fractional")).alias("fractional_orders"),
            F.count_if(invalid).alias("orders_invalid"),
            F.count_if(F.col(num_col("planned_ad_spend_pln")).isNull()).alias("missing_budget"),
            F.count_if(orders.isNull() | invalid).alias("missing_orders"),
            F.sum(F.when(~invalid, orders)).alias("orders_sum"),
        ]
        per_series = self.rows.groupBy(*self.series_keys).agg(*aggs)
        reason = _first_reason({rule: F.col(f"n_{rule}") for rule in QUARANTINE_RULES})
        bad_rows = None
        for rule in QUARANTINE_RULES:
            cond = F.col("reason") == rule
            bad_rows = (F.when(cond, F.col(f"n_{rule}")) if bad_rows is None else bad_rows.when(cond, F.col(f"n_{rule}")))
        reason_but_coverage = _first_reason(
            {rule: (F.col(f"n_{rule}") if rule != "calendar_coverage" else F.lit(0)) for rule in QUARANTINE_RULES}
        )
        return (
            per_series.withColumn("reason", reason)
            .withColumn("bad_rows", bad_rows)
            .withColumn("reason_except_coverage", reason_but_coverage)
            .withColumn("duplicates_removed", F.col("raw_rows") - F.col("kept_rows"))
        )

    def _rows_of(self, passing: DataFrame) -> DataFrame:
        good = self.rows.filter(F.col("date").isNotNull() & (F.col("day_rows") == 1))
        return good.join(passing.select(*self.series_keys), list(self.series_keys), "left_semi")

    @cached_property
    def pre_join(self) -> DataFrame:
        passing = self.series.filter(F.col("reason_except_coverage").isNull())
        return cleaned_values(self._rows_of(passing), self.series_keys)

    @cached_property
    def kept(self) -> DataFrame:
        return cleaned_values(self.kept_with_lookup, self.series_keys)

    @cached_property
    def daily(self) -> DataFrame:
        """Kept rows with ``day_of_week`` from the calendar (no split yet)."""
        rows = self.kept_with_lookup
        return cleaned_values(rows, self.series_keys, extra=[F.col("cal_day_of_week").cast("int").alias("day_of_week")])

    @cached_property
    def kept_with_lookup(self) -> DataFrame:
        """Rows of passing series with the calendar weekday already looked up."""
        passing = self.series.filter(F.col("reason").isNull())
        return self._rows_of(passing)

    @cached_property
    def quarantined(self) -> DataFrame:
        return self.series.filter(F.col("reason").isNotNull()).select(
            *self.series_keys, "reason", "raw_rows", "bad_rows"
        )

    @cached_property
    def stats(self) -> DataFrame:
        return self.series.filter(F.col("reason").isNull()).select(
            *self.series_keys,
            "raw_rows",
            F.col("kept_rows").alias("cleaned_rows"),
            "duplicates_removed",
            "yes_promo",
            "negative_orders",
            "fractional_orders",
            "orders_invalid",
            "missing_budget",
            "missing_orders",
        )


def dedup_counts(uploads: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series: raw rows, distinct rows and the duplicates removed."""
    distinct = deduplicate(uploads, series_keys)
    return (
        distinct.groupBy(*series_keys)
        .agg(F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("kept_rows"))
        .withColumn("duplicates_removed", F.col("raw_rows") - F.col("kept_rows"))
    )


# ---------------------------------------------------------------------------
# Lenient cleaner
# ---------------------------------------------------------------------------

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


@dataclass
class LenientCleaning:
    """The looser cleaner: deduplicate, map promo, flag only negative orders.

    Any integer promo is kept, budgets are never sign-checked (text becomes
    NULL), fractional orders stay as they are, and no calendar is joined. A
    series is quarantined only for an unusable promo, a bad date or a repeated
    date."""

    uploads: DataFrame
    series_keys: tuple[str, ...] = SERIES_KEYS

    @cached_property
    def rows(self) -> DataFrame:
        distinct = deduplicate(self.uploads, self.series_keys)
        token = normalize_token("promo_key")
        lenient_promo = (
            F.when(token == "yes", F.lit(1))
            .when(token.rlike(INTEGER_PATTERN), token.try_cast("int"))
            .cast("int")
        )
        day = Window.partitionBy(*self.series_keys, "day")
        return (
            distinct.withColumn("promo", lenient_promo)
            .withColumn("day_rows", F.count(F.lit(1)).over(day))
            .drop("date_key", "promo_key", "day", *map(txt_col, NUMERIC_FIELDS))
        )

    @cached_property
    def series(self) -> DataFrame:
        bad = F.col("promo").isNull() | F.col("date").isNull() | (F.col("day_rows") > 1)
        return self.rows.groupBy(*self.series_keys).agg(
            F.sum("copies").alias("raw_rows"),
            F.count(F.lit(1)).alias("kept_rows"),
            F.count_if(bad).alias("bad_rows"),
            F.count_if(F.coalesce(F.col(num_col("orders")) < 0, F.lit(False))).alias("negative_orders"),
        ).withColumn("duplicates_removed", F.col("raw_rows") - F.col("kept_rows"))

    @cached_property
    def cleaned(self) -> DataFrame:
        passing = self.series.filter(F.col("bad_rows") == 0).select(*self.series_keys)
        kept = self.rows.join(passing, list(self.series_keys), "left_semi")
        orders = F.col(num_col("orders"))
        negative = F.coalesce(orders < 0, F.lit(False))
        return kept.select(
            *[F.col(k) for k in self.series_keys],
            F.col("date"),
            F.col("promo"),
            F.col(num_col("planned_ad_spend_pln")).alias("planned_ad_spend_pln"),
            F.when(~negative, orders).alias("orders"),
            F.col(num_col("visits")).try_cast("bigint").alias("visits"),
            F.col(num_col("revenue_pln")).alias("revenue_pln"),
            F.when(negative, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("orders_invalid"),
        )

    @cached_property
    def counters(self) -> DataFrame:
        """Duplicates removed and negative orders flagged, per kept series."""
        return self.series.filter(F.col("bad_rows") == 0).select(
            *self.series_keys, "raw_rows", "kept_rows", "duplicates_removed", "negative_orders"
        )
