"""Whether demand itself grows, apart from changes in the range of products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailycast.functions import safe_divide
from dailycast.spec import SERIES_KEYS

#: 52 weeks, so that a day is compared with the same weekday.
YEAR_DAYS = 364


def yearly_growth(daily: DataFrame, shops: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Orders of each month against those of the same series on the same weekdays a year before.

    A row counts only if its series also has known orders 52 weeks earlier, so lines that are new or gone don't look like
    growth. There is a row for all shops, and for each country, category and shop; shops without a known country or category
    share the name NULL there. Days are summed up per shop before the shops' details are joined."""
    year_before = Window.partitionBy(*series_keys).orderBy(F.unix_date("date")).rangeBetween(-YEAR_DAYS, -YEAR_DAYS)
    known = daily.filter(F.col("orders").isNotNull())
    pairs = known.select("shop_id", F.date_format("date", "yyyy-MM").alias("month"), "orders", F.first("orders").over(year_before).alias("before"))
    by_shop = pairs.filter(F.col("before").isNotNull()).groupBy("month", "shop_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("orders").alias("now"), F.sum("before").alias("before"))
    named = by_shop.join(shops.select("shop_id", "country_code", "category"), "shop_id", "left")
    names = {"all": F.lit(None), "country": F.col("country_code"), "category": F.col("category"), "shop": F.col("shop_id")}
    levels = F.array(*(F.struct(F.lit(level).alias("level"), name.cast("string").alias("name")) for level, name in names.items()))
    sums = named.select("month", "days", "now", "before", F.inline(levels)).groupBy("month", "level", "name").agg(
        F.sum("days").alias("compared_days"), F.sum("now").cast("double").alias("orders"), F.sum("before").cast("double").alias("orders_year_before"))
    return sums.withColumn("growth_pct", safe_divide(100 * (F.col("orders") - F.col("orders_year_before")), F.col("orders_year_before")))
