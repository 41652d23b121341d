"""The calendar join and the guards that prove it safe.

The calendar has one row per day, so its size is bounded by the date range,
not by the volume of uploads. Spark chooses the join by the table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.functions import parse_date, strip_ws
from dailycast.operators.checks import DataCheckError, raise_if_any
from dailycast.spec import SERIES_KEYS

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _int_text(col: str):
    text = strip_ws(f"CAST(`{col}` AS STRING)")
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def type_calendar(raw: DataFrame) -> DataFrame:
    """Calendar with ``date`` as DATE and the attributes as integers (NULL when not integers)."""
    cols = [parse_date("CAST(`date` AS STRING)").alias("date")]
    if "day_of_week" in raw.columns:
        cols.append(_int_text("day_of_week").alias("day_of_week"))
    if "is_weekend" in raw.columns:
        cols.append(_int_text("is_weekend").alias("is_weekend"))
    return raw.select(*cols)


def calendar_problems(raw: DataFrame) -> DataFrame:
    """One-row summary of what makes a raw calendar unusable."""
    typed = raw.select(
        F.col("date").cast("string").alias("raw_date"),
        parse_date("CAST(`date` AS STRING)").alias("date"),
        _int_text("day_of_week").alias("dow"),
        (_int_text("is_weekend") if "is_weekend" in raw.columns else F.lit(0)).alias("weekend"),
    )
    return typed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date").alias("distinct_dates"),
        F.count_if(F.col("date").isNull()).alias("bad_dates"),
        F.count_if(F.col("dow").isNull()).alias("bad_day_of_week"),
        F.count_if(F.col("weekend").isNull()).alias("bad_is_weekend"),
    )


def validate_calendar(raw: DataFrame) -> DataFrame:
    """The typed calendar; raises if a date repeats or does not parse, or an attribute is not an integer.

    ``is_weekend`` is optional: cleaning needs only the weekday."""
    p = calendar_problems(raw).first()
    problems = []
    repeated = p["rows"] - p["bad_dates"] - p["distinct_dates"]
    if repeated:
        problems.append(f"{repeated} repeated dates")
    if p["bad_dates"]:
        problems.append(f"{p['bad_dates']} dates that do not parse")
    if p["bad_day_of_week"]:
        problems.append(f"{p['bad_day_of_week']} day_of_week values NULL or not integers")
    if p["bad_is_weekend"]:
        problems.append(f"{p['bad_is_weekend']} is_weekend values NULL or not integers")
    if problems:
        raise DataCheckError("calendar rejected: " + "; ".join(problems))
    return type_calendar(raw)


def _cal_side(calendar: DataFrame) -> DataFrame:
    cols = [F.col("date").alias("cal_date")]
    cols += [F.col(c).alias(f"cal_{c}") for c in ("day_of_week", "is_weekend") if c in calendar.columns]
    return calendar.select(*cols)


def calendar_lookup(rows: DataFrame, calendar: DataFrame, date_col: str = "date") -> DataFrame:
    """Left join to a calendar with unique dates, adding ``in_calendar`` and ``cal_*`` attributes."""
    side = _cal_side(calendar)
    joined = rows.join(side, rows[date_col] == side["cal_date"], "left")
    return joined.withColumn("in_calendar", F.col("cal_date").isNotNull()).drop("cal_date")


def left_join_calendar(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Plain left join on ``date`` (no uniqueness assumed), keeping ``cal_*`` attributes."""
    side = _cal_side(calendar)
    return rows.join(side, rows["date"] == side["cal_date"], "left")


# ---------------------------------------------------------------------------
# Guards
# ---------------------------------------------------------------------------


def key_uniqueness(rows: DataFrame, calendar: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS,
                   examples: int = 5) -> DataFrame:
    """Per side ('fact', 'calendar'): rows, distinct keys, repeated keys and the smallest examples."""
    fact_key = F.concat_ws("|", *[F.col(k).cast("string") for k in series_keys], F.date_format("date", "yyyy-MM-dd"))
    cal_key = F.date_format("date", "yyyy-MM-dd")

    def side(df: DataFrame, key, name: str) -> DataFrame:
        keyed = df.select(key.alias("key"))
        per_key = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        totals = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("n") > 1).alias("repeated_keys"),
        )
        smallest = (
            per_key.filter(F.col("n") > 1).orderBy("key").limit(examples)
            .agg(F.sort_array(F.collect_list("key")).alias("examples"))
        )
        return totals.crossJoin(smallest).select(F.lit(name).alias("side"), "rows", "distinct_keys",
                                                 "repeated_keys", "examples")

    return side(rows, fact_key, "fact").unionByName(side(calendar, cal_key, "calendar"))


def calendar_coverage(rows: DataFrame, calendar: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Rows per (series, date) whose date has no calendar row."""
    side = calendar.select("date").distinct()
    missing = rows.join(side, "date", "left_anti")
    return missing.groupBy(*series_keys, "date").agg(F.count(F.lit(1)).alias("rows"))


def join_reconciliation(rows: DataFrame, calendar: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series: rows and order sums before and after the left join, and whether they agree."""
    before = rows.groupBy(*series_keys).agg(
        F.count(F.lit(1)).alias("rows_before"), F.sum("orders").alias("sum_before")
    )
    after = left_join_calendar(rows, calendar).groupBy(*series_keys).agg(
        F.count(F.lit(1)).alias("rows_after"), F.sum("orders").alias("sum_after")
    )
    both = before.join(after, list(series_keys), "full")
    row_diff = F.coalesce(F.col("rows_after"), F.lit(0)) - F.coalesce(F.col("rows_before"), F.lit(0))
    sum_diff = F.when(F.col("sum_before").isNull() & F.col("sum_after").isNull(), F.lit(0.0)).otherwise(
        F.col("sum_after") - F.col("sum_before")
    )
    return both.select(
        *series_keys,
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
        "sum_before",
        "sum_after",
        row_diff.cast("bigint").alias("row_difference"),
        sum_diff.alias("sum_difference"),
        ((row_diff == 0) & F.coalesce(F.abs(sum_diff) <= 1e-5, F.lit(False))).alias("passed"),
    )


def unmatched_rows(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows whose joined weekday is empty after the left join."""
    joined = left_join_calendar(rows, calendar)
    return joined.filter(F.col("cal_day_of_week").isNull()).drop(*[c for c in joined.columns if c.startswith("cal_")])


def verify_join_integrity(rows: DataFrame, calendar: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """One row per check of the fact-to-calendar join: value before, after, difference, passed."""
    fact = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*[F.col(k) for k in series_keys], F.col("date")).alias("keys"),
        F.sum("orders").alias("orders_sum"),
    )
    cal = calendar.agg(F.count(F.lit(1)).alias("cal_rows"), F.count_distinct("date").alias("cal_keys"))
    side = calendar.select("date").distinct()
    uncovered = rows.join(side, "date", "left_anti").agg(F.count(F.lit(1)).alias("uncovered"))
    after = left_join_calendar(rows, calendar).agg(
        F.count(F.lit(1)).alias("rows_after"), F.sum("orders").alias("orders_sum_after")
    )
    one = fact.crossJoin(cal).crossJoin(uncovered).crossJoin(after)
    checks = F.array(
        F.struct(F.lit("fact_key_unique").alias("check"), F.col("rows").cast("double").alias("b"),
                 F.col("keys").cast("double").alias("a")),
        F.struct(F.lit("calendar_key_unique").alias("check"), F.col("cal_rows").cast("double").alias("b"),
                 F.col("cal_keys").cast("double").alias("a")),
        F.struct(F.lit("coverage").alias("check"), F.col("uncovered").cast("double").alias("b"), F.lit(0.0).alias("a")),
        F.struct(F.lit("row_count").alias("check"), F.col("rows").cast("double").alias("b"),
                 F.col("rows_after").cast("double").alias("a")),
        F.struct(F.lit("orders_sum").alias("check"), F.col("orders_sum").cast("double").alias("b"),
                 F.col("orders_sum_after").cast("double").alias("a")),
    )
    long = one.select(F.inline(checks))
    diff = F.col("a") - F.col("b")
    passed = (
        F.when(F.col("check") == "orders_sum",
               (F.col("a").isNull() & F.col("b").isNull()) | F.coalesce(F.abs(diff) <= 1e-5, F.lit(False)))
        .otherwise(F.coalesce(diff == 0, F.lit(False)))
    )
    return long.select(
        "check",
        F.col("b").alias("value_before"),
        F.col("a").alias("value_after"),
        diff.alias("difference"),
        passed.alias("passed"),
    )


def calendar_enrich(rows: DataFrame, calendar: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Add the calendar weekday to every row, replacing any existing weekday.

    Guards run first, in order: key uniqueness, coverage, reconciliation,
    unmatched rows; the first failure raises ``DataCheckError``."""
    base = rows.drop("day_of_week", "is_weekend")
    uniq = key_uniqueness(base, calendar, series_keys).collect()
    bad = [r for r in uniq if r["repeated_keys"] > 0]
    if bad:
        raise DataCheckError(
            "join key not unique: " + "; ".join(f"{r['side']} repeats {r['repeated_keys']} keys, e.g. {list(r['examples'])}" for r in bad)
        )
    raise_if_any(
        calendar_coverage(base, calendar, series_keys),
        lambda rs: "dates missing from the calendar: " + ", ".join(str(r["date"]) for r in rs),
        order_by=["date"],
    )
    raise_if_any(
        join_reconciliation(base, calendar, series_keys).filter(~F.col("passed")),
        lambda rs: "calendar join changed rows or order sums for series " + ", ".join(
            "|".join(str(r[k]) for k in series_keys) for r in rs),
    )
    raise_if_any(
        unmatched_rows(base, calendar),
        lambda rs: "rows without a weekday after the join: " + ", ".join(str(r["date"]) for r in rs),
    )
    return attach_weekday(base, calendar)


def attach_weekday(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """The left join itself: ``day_of_week`` from the calendar, nothing else added."""
    side = calendar.select(F.col("date").alias("cal_date"), F.col("day_of_week").alias("cal_dow"))
    joined = rows.drop("day_of_week").join(side, F.col("date") == F.col("cal_date"), "left")
    return joined.withColumn("day_of_week", F.col("cal_dow").cast("int")).drop("cal_date", "cal_dow")
