"""Every version of each series-day, with the period in which it was the latest one known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailycast.spec import SERIES_KEYS

VERSION_FIELDS = ("promo", "planned_ad_spend_pln", "orders", "visits", "revenue_pln", "orders_invalid")


def version_history(parsed: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Versions of each series-day from typed upload rows with a real date.

    Of rows that arrived at the same time only the one of the greatest file name counts. Rows in arrival order that repeat the
    values before them belong to the same version; values that return after a change make a new one. ``valid_to`` is NULL for
    the latest version."""
    keys = [*series_keys, "date"]
    # one shuffle by series-day serves the aggregate and the windows
    arrived = parsed.repartition(*keys).groupBy(*keys, "received_at").agg(F.max_by(F.struct(*VERSION_FIELDS), "source_file").alias("v"))
    order = Window.partitionBy(*keys).orderBy("received_at")
    first = arrived.withColumn("before", F.lag("v").over(order)).filter(~F.col("v").eqNullSafe(F.col("before")))
    return first.select(
        *keys, F.row_number().over(order).cast("bigint").alias("version"), "v.*",
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(order).alias("valid_to"),
    )


def known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The daily table as it was known at a moment: one row per series-day, with its values then."""
    at = F.lit(moment).cast(history.schema["valid_from"].dataType)
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
