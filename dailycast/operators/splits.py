"""Chronological split assignment and the audits run before a split table is written.

Splits are cut by calendar date, never sampled, so the same day always lands
in the same split and a missing target never moves a boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.operators.checks import DataCheckError
from dailycast.spec import DEFAULT_SPLITS, SERIES_KEYS, SPLITS, SplitBoundaries


def split_column(date_col: str = "date", bounds: SplitBoundaries = DEFAULT_SPLITS):
    d = F.col(date_col)
    return (
        F.when(d <= F.lit(bounds.train_end), F.lit("train"))
        .when(d <= F.lit(bounds.validation_end), F.lit("validation"))
        .when(d.isNotNull(), F.lit("test"))
    )


def assign_split(df: DataFrame, bounds: SplitBoundaries = DEFAULT_SPLITS) -> DataFrame:
    return df.withColumn("split", split_column("date", bounds))


def split_ranges(daily: DataFrame) -> DataFrame:
    """Per split: rows, first and last date (a three-row aggregate)."""
    return daily.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def split_order(daily: DataFrame, splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """Each consecutive pair of splits: the earlier one's last date, the later one's first date, ordered."""
    spark = daily.sparkSession
    pairs = spark.createDataFrame(
        [(a, b) for a, b in zip(splits, splits[1:])], "prev_split string, next_split string"
    )
    ranges = split_ranges(daily)
    prev = ranges.select(F.col("split").alias("prev_split"), F.col("last_date").alias("prev_last_date"))
    nxt = ranges.select(F.col("split").alias("next_split"), F.col("first_date").alias("next_first_date"))
    out = pairs.join(F.broadcast(prev), "prev_split", "left").join(F.broadcast(nxt), "next_split", "left")
    return out.select(
        "prev_split",
        "next_split",
        "prev_last_date",
        "next_first_date",
        (F.col("next_first_date") > F.col("prev_last_date")).alias("ordered"),
    )


def split_overlap(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS,
                  splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """Per pair of splits: dates and (series, date) keys present in both."""
    spark = daily.sparkSession
    pairs = [(a, b) for i, a in enumerate(splits) for b in splits[i + 1:]]
    pair_df = spark.createDataFrame(pairs, "split_a string, split_b string")

    def shared(keys: list[str], name: str) -> DataFrame:
        per_key = daily.groupBy(*keys).agg(F.collect_set("split").alias("in_splits"))
        exploded = per_key.select(
            F.explode(
                F.array(*[
                    F.when(F.array_contains("in_splits", a) & F.array_contains("in_splits", b),
                           F.struct(F.lit(a).alias("split_a"), F.lit(b).alias("split_b")))
                    for a, b in pairs
                ])
            ).alias("p")
        ).filter(F.col("p").isNotNull())
        return exploded.groupBy("p.split_a", "p.split_b").agg(F.count(F.lit(1)).alias(name))

    out = pair_df.join(shared(["date"], "shared_dates"), ["split_a", "split_b"], "left").join(
        shared([*series_keys, "date"], "shared_keys"), ["split_a", "split_b"], "left"
    )
    return out.select(
        "split_a",
        "split_b",
        F.coalesce("shared_dates", F.lit(0)).cast("bigint").alias("shared_dates"),
        F.coalesce("shared_keys", F.lit(0)).cast("bigint").alias("shared_keys"),
    )


def split_sizes(daily: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS, splits: tuple[str, ...] = SPLITS,
                expected: dict[str, tuple[int, int]] | None = None, require_complete_test: bool = False) -> DataFrame:
    """Rows, labelled rows and series per split; raises on a mismatch with ``expected``.

    ``expected`` maps a split to (rows, labelled_rows). With
    ``require_complete_test`` every test row must carry a target."""
    spark = daily.sparkSession
    names = spark.createDataFrame([(s,) for s in splits], "split string")
    agg = daily.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("orders").alias("labelled_rows"),
        F.count_distinct(*[F.col(k) for k in series_keys]).alias("series"),
    )
    out = names.join(agg, "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("labelled_rows", F.lit(0)).cast("bigint").alias("labelled_rows"),
        F.coalesce("series", F.lit(0)).cast("bigint").alias("series"),
    ).withColumn("complete", F.col("labelled_rows") == F.col("rows"))
    if expected or require_complete_test:
        got = {r["split"]: r for r in out.collect()}
        problems = []
        for split, (rows, labelled) in (expected or {}).items():
            r = got.get(split)
            if r is None or r["rows"] != rows or r["labelled_rows"] != labelled:
                problems.append(f"{split}: expected {rows}/{labelled}, got "
                                f"{None if r is None else (r['rows'], r['labelled_rows'])}")
        if require_complete_test and "test" in got and not got["test"]["complete"]:
            problems.append("test split has rows without a target")
        if problems:
            raise DataCheckError("split sizes: " + "; ".join(problems))
    return out


def temporal_split(rows: DataFrame, bounds: SplitBoundaries = DEFAULT_SPLITS,
                   series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Assign splits by date and report each series' rows per split."""
    with_split = assign_split(rows.drop("split"), bounds)
    return with_split.groupBy(*series_keys, "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("orders").alias("labelled_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def audit_split_ranges(ranges: list, splits: tuple[str, ...] = SPLITS) -> None:
    """Raise unless each split starts strictly after the previous one ends (gaps allowed).

    Because a split is a function of the date, ordered ranges also prove that
    no date or key sits in two splits."""
    by_split = {r["split"]: r for r in ranges}
    unknown = [s for s in by_split if s not in splits]
    if unknown:
        raise DataCheckError(f"rows outside the known splits: {unknown}")
    present = [by_split[s] for s in splits if s in by_split]
    for prev, nxt in zip(present, present[1:]):
        if not nxt["first_date"] > prev["last_date"]:
            raise DataCheckError(
                f"split {nxt['split']} starts {nxt['first_date']}, not after {prev['split']} ends {prev['last_date']}"
            )
