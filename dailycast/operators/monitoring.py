"""Watching released models: forecast errors over rolling days, and how far inputs have moved from the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailycast.operators.ordered import range_sql, running_sums, value_cuts
from dailycast.spec import DEFAULT_FEATURES, SERIES_KEYS


def rolling_errors(scored: DataFrame, tree: str = "forecast_tree_depth3", baseline: str = "forecast_baseline_median",
                   series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """For every row, its series' mean errors over the 7 and 30 calendar days that end with its date.

    Days are counted on the calendar, so a missing day shortens a window instead of reaching further back. Rows without
    orders keep their row but enter no mean; a window without known orders has NULL means. ``under_30`` and ``over_30`` are
    the shares of ``mae_30`` from demand above and below the forecast."""
    miss = F.col("orders") - F.col(tree)
    days = Window.partitionBy(*series_keys).orderBy(F.unix_date("date"))
    week, month = days.rangeBetween(-6, 0), days.rangeBetween(-29, 0)

    def above(value):
        return F.when(value.isNotNull(), F.greatest(value, F.lit(0.0)))

    return scored.select(
        *series_keys, "date",
        F.count(miss).over(week).alias("days_7"),
        F.avg(F.abs(miss)).over(week).alias("mae_7"),
        F.count(miss).over(month).alias("days_30"),
        F.avg(F.abs(miss)).over(month).alias("mae_30"),
        F.avg(F.abs(F.col("orders") - F.col(baseline))).over(month).alias("baseline_mae_30"),
        F.avg(above(miss)).over(month).alias("under_30"),
        F.avg(above(-miss)).over(month).alias("over_30"),
    )


def input_drift(daily: DataFrame, categories: tuple[str, ...] = DEFAULT_FEATURES[:2], amount: str = DEFAULT_FEATURES[2]) -> DataFrame:
    """Per month after training and input, the distance of its values from those of the labelled training rows (0 equal, 1 apart).

    For categories it is half the summed difference of the shares of all values; for amounts the largest difference between
    the shares of rows up to any amount. Amounts are counted once per distinct value for all months together, then summed
    up in order."""
    group = F.when((F.col("split") == "train") & F.col("orders").isNotNull(), F.lit("train")).when(
        F.col("split") != "train", F.date_format("date", "yyyy-MM"))
    rows = daily.select(group.alias("month"), *categories, amount).filter("month IS NOT NULL")
    sizes = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(c) for c in (*categories, amount))).collect()
    size = {r["month"]: r for r in sizes}
    months = sorted(m for m in size if m != "train")
    spark, schema = daily.sparkSession, "month string, feature string, rows bigint, missing_share double, train_missing_share double, drift double"
    trained = size.get("train")

    distance = {}
    for c in categories:
        counts = {(r["month"], r[c]): r["n"] for r in rows.filter(F.col(c).isNotNull()).groupBy("month", c).agg(F.count(F.lit(1)).alias("n")).collect()}
        for m in months if trained and trained[c] else ():
            if size[m][c]:
                differences = (counts.get((m, v), 0) / size[m][c] - counts.get(("train", v), 0) / trained[c] for v in {v for _, v in counts})
                distance[m, c] = sum(map(abs, differences)) / 2

    compared = [m for m in months if trained and trained[amount] and size[m][amount]]
    if compared:
        known = rows.filter(F.col(amount).isNotNull()).withColumn("value", F.col(amount).cast("double"))
        counts = known.groupBy("value").agg(*(F.count_if(F.col("month") == m).alias(f"n{i}") for i, m in enumerate(["train", *compared])))
        placed = counts.withColumn("range", F.expr(range_sql("value", value_cuts(known, ["value"])["value"])))
        summed = running_sums(placed, [], "value", [f"n{i}" for i in range(len(compared) + 1)])
        share = [F.col(f"n{i}_upto") / F.col(f"n{i}_all") for i in range(len(compared) + 1)]
        farthest = summed.agg(*(F.max(F.abs(s - share[0])) for s in share[1:])).first()
        distance |= {(m, amount): d for m, d in zip(compared, farthest)}

    def missing(r, c: str) -> float | None:
        return None if r is None else 1 - r[c] / r["rows"]

    out = [(m, c, size[m]["rows"], missing(size[m], c), missing(trained, c), distance.get((m, c))) for m in months for c in (*categories, amount)]
    return spark.createDataFrame(out, schema)
