"""Rule checks and quality reports over the raw uploads.

Checks that count raw rows "repeats included" work on the deduplicated rows
weighted by their ``copies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailycast.functions import (
    is_missing,
    is_non_numeric_text,
    normalize_token,
    parse_date,
    parse_number,
    promo_value,
)
from dailycast.operators.cleaning import (
    canonical_columns,
    canonicalize,
    deduplicate,
    num_col,
    txt_col,
    with_parsed_fields,
)
from dailycast.spec import SERIES_KEYS


def _weighted(df: DataFrame, group: list, name: str = "rows") -> DataFrame:
    return df.groupBy(*group).agg(F.sum("copies").cast("bigint").alias(name))


def promo_normalize(uploads: DataFrame) -> DataFrame:
    """Every distinct raw promo text with its normalised form, 0/1 value and row count."""
    counts = uploads.groupBy(F.col("promo").alias("token")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "token",
        normalize_token("token").alias("normalized"),
        promo_value("token").alias("value"),
        "rows",
    )


def promo_domain_check(uploads: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Normalised promo tokens outside 0, 1 and yes, per series, after deduplication.

    Blank text and 'nan' are tokens of their own beside NULL; of equal rows that
    write a missing promo differently, the smallest text counts."""
    bad = canonicalize(uploads, series_keys, keep=("promo",)).filter(promo_value("promo").isNull())
    distinct = bad.groupBy(*canonical_columns(series_keys)).agg(F.min(normalize_token("promo")).alias("token"))
    return distinct.groupBy(*series_keys, "token").agg(F.count(F.lit(1)).alias("rows"))


def date_parse_check(uploads: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Raw date texts that are not real year-month-day dates, per series, repeats included."""
    bad = uploads.filter(parse_date("date").isNull())
    return bad.groupBy(*series_keys, F.col("date").alias("raw_date")).agg(F.count(F.lit(1)).alias("rows"))


def date_conflicts(uploads: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Series days with more than one distinct row once exact duplicates are removed."""
    distinct = deduplicate(uploads, series_keys).filter(F.col("date").isNotNull())
    per_day = distinct.groupBy(*series_keys, "day", "date").agg(F.count(F.lit(1)).alias("rows")).drop("day")
    return per_day.filter(F.col("rows") > 1).withColumn("surplus_rows", F.col("rows") - 1)


def numeric_text_check(uploads: DataFrame, columns: tuple[str, ...] = ("planned_ad_spend_pln", "orders"),
                       series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Values that are text rather than numbers or missing, per series, column and raw value."""
    entries = F.array(*[
        F.when(is_non_numeric_text(c), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
        for c in columns
    ])
    long = uploads.select(*series_keys, F.explode(F.array_compact(entries)).alias("e"))
    return long.groupBy(*series_keys, "e.column", "e.value").agg(F.count(F.lit(1)).alias("rows"))


def negative_budget_check(uploads: DataFrame, column: str = "planned_ad_spend_pln",
                          series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Negative budgets per series and value; zero, -0 and missing pass."""
    value = parse_number(column)
    bad = uploads.select(*series_keys, value.alias("budget")).filter(F.col("budget") < 0)
    return bad.groupBy(*series_keys, "budget").agg(F.count(F.lit(1)).alias("rows"))


def target_invalid_flag(uploads: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Negative or fractional order counts on valid-date deduplicated rows: flagged, target unknown."""
    rows = with_parsed_fields(deduplicate(uploads, series_keys))
    o = F.col(num_col("orders"))
    bad = rows.filter(F.col("date").isNotNull() & o.isNotNull() & (F.col("orders_negative") | F.col("orders_fractional")))
    return bad.select(
        *series_keys, "date", o.alias("raw_orders"),
        F.col("orders_negative").alias("is_negative"),
        F.col("orders_fractional").alias("is_fractional"),
        F.lit(None).cast("double").alias("orders"),
        F.lit(1).cast("int").alias("orders_invalid"),
    ).distinct()


def defect_listing(uploads: DataFrame, calendar: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Count each kind of defect per series, kind and column over all raw rows.

    Each distinct row contributes its flags times its copies; a duplicate is
    every copy beyond the first."""
    rows = with_parsed_fields(deduplicate(uploads, series_keys))
    cal = calendar.select(F.col("date").alias("cal_date")).distinct()
    rows = rows.join(cal, F.col("date") == F.col("cal_date"), "left")
    copies = F.col("copies")

    def entry(kind: str, column: str, cond: Column, weight: Column = copies) -> Column:
        return F.when(cond, F.struct(F.lit(kind).alias("kind"), F.lit(column).alias("column"),
                                     weight.cast("bigint").alias("n")))

    token = F.col("promo_token")
    entries = [
        entry("duplicate", "row", copies > 1, copies - 1),
        entry("promo_yes", "promo", token == "yes"),
        entry("promo_invalid", "promo", F.col("promo").isNull()),
        entry("date_invalid", "date", F.col("date").isNull()),
        entry("date_outside_calendar", "date", F.col("date").isNotNull() & F.col("cal_date").isNull()),
    ]
    for c in ("planned_ad_spend_pln", "orders"):
        n, t = F.col(num_col(c)), F.col(txt_col(c))
        entries.append(entry("missing", c, n.isNull() & t.isNull()))
        entries.append(entry("not_numeric", c, t.isNotNull()))
        entries.append(entry("negative", c, F.coalesce(n < 0, F.lit(False))))
    entries.append(entry("fractional", "orders", F.col("orders_fractional")))
    long = rows.select(*series_keys, F.explode(F.array_compact(F.array(*entries))).alias("e"))
    return long.groupBy(*series_keys, "e.kind", "e.column").agg(F.sum("e.n").cast("bigint").alias("rows")).filter(
        F.col("rows") > 0)


def row_expectations(uploads: DataFrame, cleaned: DataFrame, kept_series: DataFrame,
                     series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Check the cleaned table against facts derived from the raw uploads of the kept series.

    'occurs_once' for every series-day; 'has_value' where the raw target is a
    whole number >= 0; 'null_and_flagged' where it is negative or fractional;
    'null_not_flagged' where it is missing. Absent keys fail."""
    distinct = with_parsed_fields(deduplicate(uploads, series_keys)).filter(F.col("date").isNotNull())
    distinct = distinct.join(kept_series.select(*series_keys), list(series_keys), "left_semi")
    o = F.col(num_col("orders"))
    bad_orders = F.col("orders_negative") | F.col("orders_fractional")
    raw_missing = o.isNull() & F.col(txt_col("orders")).isNull()
    kind = (
        F.when(o.isNotNull() & ~bad_orders, F.lit("has_value"))
        .when(o.isNotNull() & bad_orders, F.lit("null_and_flagged"))
        .when(raw_missing, F.lit("null_not_flagged"))
    )
    key = [*series_keys, "day"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy("day"))
    facts = distinct.select(*key, kind.alias("kind"), o.alias("raw_orders"), place.alias("place"))
    once = F.when(F.col("place") == 1, F.lit("occurs_once"))
    expected = facts.select(*key, "raw_orders", F.explode(F.array_compact(F.array("kind", once))).alias("expectation"))
    days = cleaned.select(*series_keys, F.unix_date("date").cast("bigint").alias("day"), "orders", "orders_invalid")
    per_key = days.repartition(*key).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.first("orders").alias("orders"), F.first("orders_invalid").alias("flag"))
    joined = expected.join(per_key, key, "left")
    e = F.col("expectation")
    ok = (
        F.when(e == "occurs_once", F.col("n") == 1)
        .when(e == "has_value", F.col("orders").eqNullSafe(F.col("raw_orders")) & (F.col("flag") == 0))
        .when(e == "null_and_flagged", F.col("orders").isNull() & (F.col("flag") == 1))
        .when(e == "null_not_flagged", F.col("orders").isNull() & (F.col("flag") == 0))
    )
    return joined.groupBy("expectation").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~F.coalesce(ok & F.col("n").isNotNull(), F.lit(False))).alias("failed"),
    )


def _headline_counts(flags: DataFrame, series_keys: tuple[str, ...]) -> DataFrame:
    """Rows, distinct series-days and how often each flag is set, in one row; counted per series-day first."""
    names = [c for c in flags.columns if c not in (*series_keys, "date")]
    days = flags.repartition(*series_keys, "date").groupBy(*series_keys, "date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c)).alias(c) for c in names])
    return days.agg(F.count("date").alias("distinct_dates"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", *names)])


def before_after(uploads: DataFrame, cleaned: DataFrame, kept_series: DataFrame,
                 series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Headline counts over the kept series: raw uploads against the cleaned rows."""
    o = parse_number("orders")
    raw = uploads.select(
        *series_keys, parse_date("date").alias("date"),
        (o.isNotNull() & (o >= 0) & (o % 1 == 0)).alias("valid_targets"),
        is_missing("orders").alias("missing_targets"),
        (o < 0).alias("negative_targets"),
        (normalize_token("promo") == "yes").alias("text_promos"),
        is_missing("planned_ad_spend_pln").alias("empty_budgets"),
    )
    before = _headline_counts(raw.join(kept_series.select(*series_keys), list(series_keys), "left_semi"), series_keys)
    c = F.col("orders")
    after = _headline_counts(cleaned.select(
        *series_keys, "date",
        (c.isNotNull() & (c >= 0) & (c % 1 == 0)).alias("valid_targets"),
        c.isNull().alias("missing_targets"),
        (c < 0).alias("negative_targets"),
        F.lit(False).alias("text_promos"),
        F.col("planned_ad_spend_pln").isNull().alias("empty_budgets"),
    ), series_keys)
    metrics = ["rows", "distinct_dates", "valid_targets", "missing_targets", "negative_targets", "text_promos",
               "empty_budgets"]

    def long(df: DataFrame, name: str) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias(name)) for m in metrics])
        return df.select(F.inline(entries))

    both = long(before, "before").join(long(after, "after"), "metric")
    return both.select("metric", "before", "after", (F.col("after") - F.col("before")).alias("difference"))


def column_type_audit(table: DataFrame) -> DataFrame:
    """Per column: stored type, real NULL count and how often its text form is exactly 'NULL'."""
    aggs = []
    for c in table.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.count_if(F.col(c).cast("string") == "NULL").alias(f"{c}__text")]
    wide = table.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"{f.name}__nulls").alias("null_count"), F.col(f"{f.name}__text").alias("null_text_count"))
        for f in table.schema.fields
    ])
    return wide.select(F.inline(entries))


def control_totals(cleaned: DataFrame, fact: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series: valid target counts and sums in the cleaned and the loaded table, and whether they agree."""
    a = cleaned.groupBy(*series_keys).agg(F.count("orders").alias("count_clean"), F.sum("orders").alias("sum_clean"))
    b = fact.groupBy(*series_keys).agg(F.count("orders").alias("count_fact"), F.sum("orders").alias("sum_fact"))
    both = a.join(b, list(series_keys), "full")
    cc = F.coalesce("count_clean", F.lit(0)).cast("bigint")
    cf = F.coalesce("count_fact", F.lit(0)).cast("bigint")
    sum_match = F.when(F.col("sum_clean").isNull() & F.col("sum_fact").isNull(), F.lit(True)).otherwise(
        F.coalesce(F.abs(F.col("sum_clean") - F.col("sum_fact")) <= 1e-8 + 1e-5 * F.abs(F.col("sum_fact")), F.lit(False))
    )
    return both.select(*series_keys, cc.alias("count_clean"), cf.alias("count_fact"), "sum_clean", "sum_fact",
                       (cc == cf).alias("count_match"), sum_match.alias("sum_match"))
