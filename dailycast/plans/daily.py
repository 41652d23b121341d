"""The checked daily table: strict cleaning, calendar weekday and chronological splits.

``prepare_daily_splits`` is the full job: it runs every guard and audit as a
few fused aggregates and only then writes the table partitioned by split.
Each run writes a new folder, so readers of an earlier table are never
disturbed. ``checked_daily`` returns the table for a given input, prepared once
per session; ``daily_table`` builds the same rows lazily without writing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.operators.checks import DataCheckError
from dailycast.operators.cleaning import StrictCleaning
from dailycast.operators.contracts import require_schema
from dailycast.operators.joins import validate_calendar
from dailycast.operators.splits import assign_split, audit_split_ranges
from dailycast.sources.tables import read_calendar, read_uploads, write_table
from dailycast.sources.workspace import workspace_path
from dailycast.spec import (
    DEFAULT_SPLITS,
    REQUIRED_CALENDAR_COLUMNS,
    REQUIRED_UPLOAD_COLUMNS,
    SERIES_KEYS,
    SplitBoundaries,
)

DAILY_COLUMNS = (
    "shop_id", "line_code", "date", "promo", "planned_ad_spend_pln", "orders", "visits", "revenue_pln",
    "orders_invalid", "day_of_week", "split",
)


@dataclass
class Inputs:
    uploads: DataFrame
    calendar: DataFrame


def load_inputs(spark: SparkSession, data_dir: str, check: bool = True) -> Inputs:
    """Uploads as text and the validated, typed calendar."""
    uploads = read_uploads(spark, data_dir)
    raw_cal = read_calendar(spark, data_dir)
    if check:
        require_schema(uploads, "input", REQUIRED_UPLOAD_COLUMNS)
        require_schema(raw_cal, "calendar", REQUIRED_CALENDAR_COLUMNS)
    return Inputs(uploads, validate_calendar(raw_cal))


def strict_cleaning(spark: SparkSession, data_dir: str, series_keys: tuple[str, ...] = SERIES_KEYS) -> StrictCleaning:
    inputs = load_inputs(spark, data_dir)
    return StrictCleaning(inputs.uploads, inputs.calendar, series_keys)


def daily_from(cleaning: StrictCleaning, bounds: SplitBoundaries = DEFAULT_SPLITS) -> DataFrame:
    return assign_split(cleaning.daily, bounds).select(*cleaning.series_keys, *DAILY_COLUMNS[2:])


def clean_uploads(uploads: DataFrame, raw_calendar: DataFrame, bounds: SplitBoundaries = DEFAULT_SPLITS) -> DataFrame:
    """Rows of the checked daily table from any uploads frame (Parquet or CSV) and a raw calendar."""
    require_schema(uploads, "input", REQUIRED_UPLOAD_COLUMNS)
    require_schema(raw_calendar, "calendar", REQUIRED_CALENDAR_COLUMNS)
    return daily_from(StrictCleaning(uploads, validate_calendar(raw_calendar)), bounds)


def daily_table(spark: SparkSession, data_dir: str, bounds: SplitBoundaries = DEFAULT_SPLITS) -> DataFrame:
    """Rows of the checked daily table, computed lazily without the write."""
    return daily_from(strict_cleaning(spark, data_dir), bounds)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[None]:
    """Keep rows that several steps read on the executors' disks meanwhile, which leaves the memory to sorts and joins."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()


def run_guards(cleaning: StrictCleaning, daily: DataFrame) -> list:
    """Calendar guard and split audit in two small aggregates; returns the per-split ranges.

    Rows and order sums entering the join come from the per-series aggregate
    that decided the quarantine; those leaving it come from the final rows."""
    before = cleaning.series.filter(F.col("reason").isNull()).agg(
        F.coalesce(F.sum("kept_rows"), F.lit(0)).alias("rows"), F.sum("orders_sum").alias("orders_sum")
    ).first()
    per_split = daily.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("day_of_week").isNull()).alias("unmatched"),
        F.sum("orders").alias("orders_sum"),
    ).collect()
    rows_after = sum(r["rows"] for r in per_split)
    sums = [r["orders_sum"] for r in per_split if r["orders_sum"] is not None]
    sum_after = sum(sums) if sums else None
    unmatched = sum(r["unmatched"] for r in per_split)
    if unmatched:
        raise DataCheckError(f"{unmatched} rows have no calendar weekday after the join")
    if rows_after != before["rows"]:
        raise DataCheckError(f"calendar join changed the row count: {before['rows']} -> {rows_after}")
    sb = before["orders_sum"]
    if (sb is None) != (sum_after is None) or (sb is not None and abs(sum_after - sb) > 1e-5 * max(1.0, abs(sb))):
        raise DataCheckError(f"calendar join changed the order sum: {sb} -> {sum_after}")
    audit_split_ranges(per_split)
    return per_split


def prepare_daily_splits(spark: SparkSession, data_dir: str, output_path: str | None = None,
                         bounds: SplitBoundaries = DEFAULT_SPLITS) -> DataFrame:
    """Clean every series, add the weekday, split by date, audit, then write partitioned by split.

    The deduplicated, flagged rows feed both the per-series rule aggregate and
    the kept rows, so they are computed once, as is the aggregate. Quarantined series
    (with the first rule each breaks) and per-series cleaning counters are
    written beside the table. Returns the written table."""
    out = output_path or workspace_path(spark, "daily", uuid.uuid4().hex)
    cleaning = strict_cleaning(spark, data_dir)
    with computed_once(cleaning.rows), computed_once(cleaning.series):
        daily = daily_from(cleaning, bounds)
        require_schema(daily, "joined", ("day_of_week",), ("is_weekend",), check_empty=False)
        run_guards(cleaning, daily)
        written = write_table(daily, out, partition_by=("split",))
        cleaning.quarantined.write.mode("overwrite").parquet(out + "_quarantine")
        cleaning.stats.write.mode("overwrite").parquet(out + "_cleaning_stats")
    result = written.select(*DAILY_COLUMNS)
    if output_path is None:
        _WRITTEN[_cache_key(spark, data_dir)] = Prepared(result, out + "_quarantine", out + "_cleaning_stats")
    return result


@dataclass
class Prepared:
    """The written daily table and the quarantine and counter tables written beside it."""

    daily: DataFrame
    quarantine_path: str
    stats_path: str


_WRITTEN: dict[tuple, "Prepared"] = {}


def input_stamp(spark: SparkSession, data_dir: str) -> tuple:
    """Size and modification time of the uploads and calendar tables, to notice changed input."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamp = []
    for name in ("daily_uploads", "calendar_days"):
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        stamp.append((summary.getLength(), status.getModificationTime()))
    return tuple(stamp)


def checked_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written daily table for ``data_dir``, prepared once per session and input version.

    Reports read this table instead of re-cleaning the raw uploads, as a data
    team would read the processed zone."""
    return prepared_outputs(spark, data_dir).daily


def prepared_outputs(spark: SparkSession, data_dir: str) -> "Prepared":
    """The daily table, quarantine and counters for ``data_dir``, prepared once per session and input version."""
    key = _cache_key(spark, data_dir)
    if key not in _WRITTEN:
        prepare_daily_splits(spark, data_dir)
    return _WRITTEN[key]


def _cache_key(spark: SparkSession, data_dir: str) -> tuple:
    return (spark.sparkContext.applicationId, data_dir, workspace_path(spark, "daily"), input_stamp(spark, data_dir))
