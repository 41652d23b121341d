"""Demand reports over the checked daily table.

The daily table holds at most one row per series and calendar day, so every
per-series group here (windows, exact medians) is bounded by the length of the
date span, however many series or shops the table holds. Aggregates use
partial (map-side) aggregation; the only joins are to small per-series or
per-bin summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailycast.functions import round_half_up, safe_divide, weekday_name
from dailycast.spec import SERIES_KEYS


def _keys(series_keys: tuple[str, ...]) -> list[Column]:
    return [F.col(k) for k in series_keys]


def month_of(col: str = "date") -> Column:
    return F.date_format(F.col(col), "yyyy-MM")


def demand_measures() -> list[Column]:
    """The four shared measures: rows, rows with a target, their sum and mean."""
    return [
        F.count(F.lit(1)).alias("total_days"),
        F.count("orders").alias("valid_orders_days"),
        F.sum("orders").alias("sum_orders"),
        F.avg("orders").alias("avg_orders"),
    ]


def by_promo(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    return daily.groupBy(*series_keys, "promo").agg(*demand_measures())


def by_month(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    return daily.groupBy(*series_keys, month_of().alias("month")).agg(*demand_measures())


def by_weekday(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Measures per weekday; the label is attached after the aggregate."""
    agg = daily.groupBy(*series_keys, "day_of_week").agg(*demand_measures())
    return agg.select(*series_keys, "day_of_week", weekday_name("day_of_week").alias("day_name"),
                      "total_days", "valid_orders_days", "sum_orders", "avg_orders")


def null_counts(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    return daily.groupBy(*series_keys).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("orders").alias("known_orders_count"),
        F.count_if(F.col("orders").isNull()).alias("missing_orders_count"),
    )


def null_aware_mean(daily: DataFrame, columns: tuple[str, ...] = ("planned_ad_spend_pln", "orders", "visits", "revenue_pln"),
                    series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Rows, non-NULL count and mean of non-NULL values side by side, per series and column.

    One aggregate computes all columns; the result is then unpivoted."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean")]
    wide = daily.groupBy(*series_keys).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("non_null"), F.col(f"{c}__mean").alias("mean"))
        for c in columns
    ])
    return wide.select(*series_keys, "rows", F.inline(entries)).select(
        *series_keys, "column", "rows", "non_null", "mean"
    )


def describe_measure(daily: DataFrame, value: str = "orders", series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Count, sum, mean and exact median of the non-NULL values per series."""
    return daily.groupBy(*series_keys).agg(
        F.count(value).alias("count"),
        F.sum(value).cast("double").alias("sum"),
        F.avg(value).alias("mean"),
        F.median(value).alias("median"),
    )


def outlier_sensitivity(daily: DataFrame, value: str = "orders", series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Min, max, mean and median per series, with and without every row equal to the series maximum."""
    maxima = daily.groupBy(*series_keys).agg(F.max(value).alias("_max"))
    joined = daily.select(*series_keys, value).join(maxima, list(series_keys), "inner")
    v = F.col(value)
    w = F.when(v != F.col("_max"), v)
    wide = joined.groupBy(*series_keys).agg(
        F.min(v).alias("min_w"), F.max(v).alias("max_w"), F.avg(v).alias("mean_w"), F.median(v).alias("median_w"),
        F.min(w).alias("min_o"), F.max(w).alias("max_o"), F.avg(w).alias("mean_o"), F.median(w).alias("median_o"),
    )
    entries = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_w").cast("double").alias("with_value"),
                 F.col(f"{m}_o").cast("double").alias("without_value"))
        for m in ("min", "max", "mean", "median")
    ])
    return wide.select(*series_keys, F.inline(entries))


def monthly_extremes(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series and month, plus a 'total' row per series, in one grouping-sets aggregate.

    The lowest and highest day carry the earliest date holding that value."""
    with_month = daily.withColumn("month", month_of())
    o = F.col("orders")
    valid = o.isNotNull()
    grouped = with_month.groupingSets([[*series_keys, "month"], list(series_keys)], *series_keys, "month")
    agg = grouped.agg(
        *demand_measures(),
        F.count_if(o.isNull()).alias("missing_days"),
        F.min(o).alias("min_orders"),
        F.min_by(F.col("date"), F.when(valid, F.struct(o, F.col("date")))).alias("min_date"),
        F.max(o).alias("max_orders"),
        F.min_by(F.col("date"), F.when(valid, F.struct(-o, F.col("date")))).alias("max_date"),
        F.grouping("month").alias("_total"),
    )
    return agg.select(
        *series_keys,
        F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.col("month")).alias("month"),
        "total_days", "valid_orders_days", "sum_orders", "avg_orders", "missing_days",
        "min_orders", "min_date", "max_orders", "max_date",
    )


def promo_months_having(daily: DataFrame, min_days: int = 5, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    return (
        daily.filter((F.col("promo") == 1) & F.col("orders").isNotNull())
        .groupBy(*series_keys, month_of().alias("month"))
        .agg(F.count(F.lit(1)).alias("promo_days"), F.avg("orders").alias("avg_orders"))
        .filter(F.col("promo_days") >= min_days)
    )


def group_uplift(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Promotion against none, and Saturday against Monday, per series."""
    o = F.col("orders")
    wide = daily.groupBy(*series_keys).agg(
        F.avg(F.when(F.col("promo") == 1, o)).alias("promo_a"),
        F.avg(F.when(F.col("promo") == 0, o)).alias("promo_b"),
        F.avg(F.when(F.col("day_of_week") == 5, o)).alias("sat_a"),
        F.avg(F.when(F.col("day_of_week") == 0, o)).alias("sat_b"),
    )
    entries = F.array(
        F.struct(F.lit("promo").alias("comparison"), F.col("promo_a").alias("mean_a"), F.col("promo_b").alias("mean_b")),
        F.struct(F.lit("saturday_vs_monday").alias("comparison"), F.col("sat_a").alias("mean_a"),
                 F.col("sat_b").alias("mean_b")),
    )
    long = wide.select(*series_keys, F.inline(entries))
    diff = F.col("mean_a") - F.col("mean_b")
    return long.select(
        *series_keys, "comparison", "mean_a", "mean_b",
        diff.alias("difference"),
        safe_divide(F.col("mean_a"), F.col("mean_b")).alias("ratio"),
        safe_divide(100 * diff, F.col("mean_b")).alias("pct_uplift"),
    )


def weighted_mean_check(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Re-aggregate weekday groups: sums must add up; the right overall mean is Σsum / Σcount."""
    groups = by_weekday(daily, series_keys)
    re_agg = groups.groupBy(*series_keys).agg(
        F.sum("sum_orders").alias("group_sum"),
        F.sum("valid_orders_days").alias("group_count"),
        F.avg("avg_orders").alias("mean_of_means"),
    )
    direct = daily.groupBy(*series_keys).agg(F.sum("orders").alias("total_sum"), F.avg("orders").alias("direct_mean"))
    both = re_agg.join(direct, list(series_keys), "full")
    match = F.when(F.col("group_sum").isNull() & F.col("total_sum").isNull(), F.lit(True)).otherwise(
        F.coalesce(F.abs(F.col("group_sum") - F.col("total_sum")) <= 1e-9 * F.abs(F.col("total_sum")), F.lit(False))
    )
    return both.select(
        *series_keys, "group_sum", "total_sum", match.alias("sums_match"),
        safe_divide(F.col("group_sum"), F.col("group_count")).alias("weighted_mean"),
        "mean_of_means", "direct_mean",
    )


def target_histogram(daily: DataFrame, low: float = 30.0, width: float = 10.0, bins: int = 11,
                     value: str = "orders") -> DataFrame:
    """Counts in fixed bins [low + w(i-1), low + wi); the last bin also holds its upper edge.

    Values outside the range are left out. Shares and the modal bin (ties to
    the lower bin) are computed over the bins' small result."""
    spark = daily.sparkSession
    high = low + width * bins
    v = F.col(value)
    idx = F.when((v >= low) & (v < high), F.floor((v - low) / width).cast("int") + 1).when(v == high, F.lit(bins))
    counts = daily.select(idx.alias("bin")).filter(F.col("bin").isNotNull()).groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    full = all_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(low) + F.lit(width) * (F.col("bin") - 1)).cast("double").alias("bin_low"),
        (F.lit(low) + F.lit(width) * F.col("bin")).cast("double").alias("bin_high"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )
    # The bins table has a fixed, small number of rows, so a global window is fine here.
    everything = Window.partitionBy()
    total = F.sum("rows").over(everything)
    first_max = F.min(F.when(F.col("rows") == F.max("rows").over(everything), F.col("bin"))).over(everything)
    return full.select(
        "bin", "bin_low", "bin_high", "rows",
        safe_divide(F.col("rows"), total).alias("share"),
        ((F.col("bin") == first_max) & (total > 0)).alias("is_modal"),
    )


def series_date_gaps(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Days without a row between each series' first and last day, and the longest run of them."""
    w = Window.partitionBy(*series_keys).orderBy("date")
    gaps = daily.select(*series_keys, "date", "orders").withColumn(
        "gap", F.coalesce(F.datediff(F.col("date"), F.lag("date").over(w)) - 1, F.lit(0))
    )
    return gaps.groupBy(*series_keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("present_days"),
        F.sum("gap").cast("bigint").alias("missing_days"),
        F.max("gap").cast("int").alias("longest_gap"),
        F.count_if(F.col("orders").isNull()).alias("null_target_days"),
    )


def daily_series(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Each series in date order, gaps kept as gaps and NULL targets kept as NULL."""
    w = Window.partitionBy(*series_keys).orderBy("date")
    return daily.select(
        *series_keys, "date", F.row_number().over(w).alias("position"), "orders", "planned_ad_spend_pln", "promo"
    )


def first_days(daily: DataFrame, n: int = 10, series_keys: tuple[str, ...] = SERIES_KEYS,
               extra: tuple[str, ...] = ("promo", "orders")) -> DataFrame:
    """The ``n`` earliest days of every series; ``rank`` 1 is the earliest."""
    w = Window.partitionBy(*series_keys).orderBy("date")
    ranked = daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(*series_keys, "rank", "date", *extra)


def top_days(daily: DataFrame, k: int = 5, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Each series' ``k`` days with most orders; ties go to the earlier date."""
    w = Window.partitionBy(*series_keys).orderBy(F.col("orders").desc(), F.col("date"))
    ranked = daily.filter(F.col("orders").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(*series_keys, "rank", "date", "orders")


def promo_days(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    return daily.filter(F.col("promo") == 1).select(*series_keys, "date", "promo")


def dataset_profile(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per split: size, series, date range, targets, budgets and the observed category values.

    The category lists are bounded (two promo values, seven weekdays)."""
    return daily.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*_keys(series_keys)).alias("series"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("orders").alias("valid_targets"),
        F.count_if(F.col("orders").isNull()).alias("missing_targets"),
        F.count_if(F.col("orders_invalid") == 1).alias("invalid_targets"),
        F.sum("orders").alias("target_sum"),
        F.count_if(F.col("planned_ad_spend_pln").isNull()).alias("missing_budgets"),
        F.sort_array(F.collect_set("promo")).alias("promo_values"),
        F.sort_array(F.collect_set("day_of_week")).alias("weekday_values"),
    )


def group_domain_check(daily: DataFrame, expected: tuple[int, ...] = (0, 1),
                       series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series: observed promo groups, the expected ones missing, and unexpected ones."""
    exp = F.array(*[F.lit(v) for v in expected])
    groups = daily.groupBy(*series_keys).agg(F.sort_array(F.collect_set("promo")).alias("groups"))
    return groups.select(
        *series_keys, "groups",
        F.sort_array(F.array_except(exp, F.col("groups"))).alias("missing_groups"),
        F.sort_array(F.array_except(F.col("groups"), exp)).alias("unexpected_groups"),
    ).withColumn("passed", (F.size("missing_groups") == 0) & (F.size("unexpected_groups") == 0))


def series_summary(daily: DataFrame, shops: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """One row per series with its shop's attributes and demand totals.

    The shops table grows with the data, so its join strategy is left to
    adaptive execution (broadcast when its measured size is small)."""
    per_series = daily.groupBy(*series_keys).agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count("orders").alias("valid_orders_days"),
        F.sum("orders").alias("sum_orders"),
        F.avg("orders").alias("avg_orders"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    shop_attrs = shops.select(
        "shop_id",
        F.regexp_replace("shop_name", r"^\s+|\s+$", "").alias("shop_name"),
        "country_code",
        "category",
    )
    joined = per_series.join(shop_attrs, "shop_id", "left")
    return joined.select(
        *series_keys, "shop_name", "country_code", "category",
        "total_days", "valid_orders_days", "sum_orders", "avg_orders", "first_date", "last_date",
    )


def pooled_summaries(daily: DataFrame) -> DataFrame:
    """Promo, month and weekday summaries over all series, labelled, means rounded to 2 places."""
    def one(report: str, key: Column) -> DataFrame:
        agg = daily.groupBy(key.alias("grupa")).agg(*demand_measures())
        return agg.select(F.lit(report).alias("report"), F.col("grupa").cast("string").alias("grupa"),
                          "total_days", "valid_orders_days", "sum_orders",
                          round_half_up("avg_orders", 2).alias("avg_orders"))

    promo = one("by_promo", F.col("promo"))
    month = one("by_month", month_of())
    weekday = (
        daily.groupBy("day_of_week").agg(*demand_measures())
        .select(F.lit("by_weekday").alias("report"), weekday_name("day_of_week").alias("grupa"),
                "total_days", "valid_orders_days", "sum_orders", round_half_up("avg_orders", 2).alias("avg_orders"))
    )
    return promo.unionByName(month).unionByName(weekday)
