"""Exact medians and running sums over sorted values, when there are too many values for one task.

The values are cut into ranges of about equal row counts by an approximate quantile sketch. Each range is summed and sorted on
its own, and the totals of the ranges before it are added. The cuts decide only how work is dealt out, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that the values of a column are cut into.
RANGES = 64


def value_cuts(rows: DataFrame, columns: list[str], ranges: int = RANGES) -> dict[str, list[float]]:
    """For each column the upper ends of all value ranges but the last, from one pass over the rows."""
    shares = [i / ranges for i in range(1, ranges)]
    found = rows.agg(*(F.percentile_approx(F.col(c).cast("double"), shares, 10 * ranges).alias(f"c{i}") for i, c in enumerate(columns))).first()
    return {c: sorted(set(found[f"c{i}"] or [])) for i, c in enumerate(columns)}


def range_sql(column: str, cuts: list[float], first: int = 0) -> str:
    """SQL for the number of the range that a column's value falls in, by halving the cuts."""
    if not cuts:
        return str(first)
    middle = len(cuts) // 2
    low, high = range_sql(column, cuts[:middle], first), range_sql(column, cuts[middle + 1 :], first + middle + 1)
    return f"CASE WHEN `{column}` <= {cuts[middle]!r}D THEN {low} ELSE {high} END"


def exact_median(rows: DataFrame, column: str, ranges: int = RANGES) -> float | None:
    """The median of the non-NULL values, the mean of the two middle ones for an even count; None without values.

    Only the ranges with the middle ranks are shuffled and sorted.
    """
    values = rows.select(F.col(column).cast("double").alias("value")).filter("value IS NOT NULL")
    placed = values.withColumn("range", F.expr(range_sql("value", value_cuts(values, ["value"], ranges)["value"])))
    sizes = sorted((r["range"], r["n"]) for r in placed.groupBy("range").agg(F.count(F.lit(1)).alias("n")).collect())
    total, wanted = sum(n for _, n in sizes), {}
    for rank in ((total + 1) // 2, total // 2 + 1) if total else ():
        before = 0
        for number, n in sizes:
            if before + n >= rank:
                break
            before += n
        wanted[rank] = number, rank - before
    if not wanted:
        return None
    counts = placed.filter(F.col("range").isin([number for number, _ in wanted.values()])).groupBy("range", "value").agg(F.count(F.lit(1)).alias("n"))
    upto = counts.select("range", "value", F.sum("n").over(Window.partitionBy("range").orderBy("value")).alias("upto"))
    found = upto.agg(*(F.min(F.when((F.col("range") == number) & (F.col("upto") >= rank), F.col("value"))) for number, rank in wanted.values())).first()
    return (found[0] + found[-1]) / 2


def running_sums(rows: DataFrame, keys: list[str], value: str, sums: list[str]) -> DataFrame:
    """``rows`` with ``<sum>_upto``, the sum over all rows of the same keys with at most this value, and ``<sum>_all`` over all of them.

    ``rows`` has one row for each combination of keys and value, and its ``range``, which must not fall as the value grows.
    ``next_value`` is the next larger value of the same keys.
    """
    own = Window.partitionBy(*keys, "range").orderBy(value)
    within = rows.select("*", *(F.sum(c).over(own).alias(f"{c}_within") for c in sums), F.lead(value).over(own).alias("_next"))
    totals = rows.groupBy(*keys, "range").agg(*(F.sum(c).alias(f"{c}_range") for c in sums), F.min(value).alias("_first"))
    every = Window.partitionBy(*keys)
    before = every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *(F.col(k).alias(f"_{k}") for k in keys), F.col("range").alias("_range"), F.lead("_first").over(every.orderBy("range")).alias("_following"),
        *(F.coalesce(F.sum(f"{c}_range").over(before), F.lit(0)).alias(f"{c}_before") for c in sums),
        *(F.sum(f"{c}_range").over(every).alias(f"{c}_all") for c in sums),
    )
    same = F.col("range") == F.col("_range")
    for k in keys:
        same &= F.col(k) == F.col(f"_{k}")
    return within.join(offsets, same).select(
        *rows.columns, F.coalesce("_next", "_following").alias("next_value"),
        *((F.col(f"{c}_within") + F.col(f"{c}_before")).alias(f"{c}_upto") for c in sums), *(f"{c}_all" for c in sums),
    )
