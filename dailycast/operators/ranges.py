"""Ranges around forecasts, from how far the same series' forecasts were off before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.spec import SERIES_KEYS

#: Of 20 errors in order, one at either end is left out of a range, so that nine of ten forecasts fall into it.
ENDS = 20


def usual_errors(scored: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series the number of errors (``error_days``) and those at the ends of the range, ``error_low`` and ``error_high``.

    With n errors these are the k-th smallest and the k-th largest, k being (n + 1) / 20 rounded down; both are NULL if k is 0.
    ``scored`` has ``orders`` and ``forecast``. A series has one row per day at most, which bounds its list of errors."""
    miss = F.col("orders") - F.col("forecast")
    errors = scored.groupBy(*series_keys).agg(F.sort_array(F.collect_list(miss)).alias("errors"))
    n = F.size("errors")
    k = F.floor((n + 1) / ENDS).cast("int")
    return errors.select(*series_keys, n.cast("bigint").alias("error_days"), F.get("errors", k - 1).alias("error_low"), F.get("errors", n - k).alias("error_high"))


def with_range(forecasts: DataFrame, errors: DataFrame, forecast: str, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """``forecasts`` with ``error_days`` and the range ``low`` to ``high``, never below 0; NULL for series with too few errors."""
    joined = forecasts.join(errors, list(series_keys), "left")
    ends = {name: F.col(forecast) + F.col(f"error_{name}") for name in ("low", "high")}
    return joined.withColumns({
        "error_days": F.coalesce("error_days", F.lit(0)).cast("bigint"),
        **{name: F.when(end < 0, F.lit(0.0)).otherwise(end) for name, end in ends.items()},
    }).drop("error_low", "error_high")
