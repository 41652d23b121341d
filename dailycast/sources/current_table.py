"""A "current" daily table that keeps the latest arrival per series-day, updated in place.

The table is Parquet, partitioned by month and by a hash bucket of the series.
An update touches only the (month, bucket) partitions its rows fall in: it reads
those partitions, resolves the winner per key, stages the result and replaces
just those partitions with a dynamic partition overwrite, one file per
partition. Buckets spread a busy month over many tasks and files. Replaying the
same update gives the same table, which makes it safe as the sink of a restarted
stream. The column ``versions`` adds up over updates, so an update that carries it
has an id, and is applied once.

A write that fails while partitions are being replaced leaves its staged rows in
place, and the next update finishes that replacement first, so no stored row is
lost. One writer at a time may update a table.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.functions import is_fractional, parse_date, parse_number, promo_value
from dailycast.sources.workspace import path_exists
from dailycast.spec import SERIES_KEYS

MONTH_COL = "month"
BUCKET_COL = "bucket"
PARTITION_COLS = (MONTH_COL, BUCKET_COL)
VERSIONS_COL = "versions"
BUCKETS = 16
CURRENT_COLUMNS = (
    "shop_id", "line_code", "date", "promo", "planned_ad_spend_pln", "orders", "visits", "revenue_pln",
    "orders_invalid", "received_at", "source_file",
)


def parse_upload_rows(uploads: DataFrame) -> DataFrame:
    """Typed values of raw upload rows, row by row (no series-level rules).

    Promo: 0/1, yes is 1, other tokens NULL. Numbers: decimal text else NULL.
    Negative or fractional orders become NULL with ``orders_invalid`` 1."""
    orders = parse_number("orders")
    invalid = F.coalesce((orders < 0) | is_fractional(orders), F.lit(False))
    return uploads.select(
        "shop_id", "line_code",
        parse_date("date").alias("date"),
        promo_value("promo").alias("promo"),
        parse_number("planned_ad_spend_pln").alias("planned_ad_spend_pln"),
        F.when(~invalid, orders).alias("orders"),
        parse_number("visits").try_cast("bigint").alias("visits"),
        parse_number("revenue_pln").alias("revenue_pln"),
        F.when(invalid, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("orders_invalid"),
        "received_at", "source_file",
    )


def arrival_order():
    """Later arrival wins; on equal arrival times the greater file name wins."""
    return F.struct(F.col("received_at"), F.col("source_file"))


def latest_per_key(rows: DataFrame, extra: tuple[str, ...] = (), series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """One row per (series, date): the fields of its latest arrival."""
    value_cols = [c for c in CURRENT_COLUMNS if c not in (*series_keys, "date")] + list(extra)
    agg = rows.repartition(*series_keys, "date").groupBy(*series_keys, "date").agg(
        F.max_by(F.struct(*value_cols), arrival_order()).alias("v"))
    return agg.select(*series_keys, "date", *[F.col(f"v.{c}").alias(c) for c in value_cols])


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same call."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def _replace_partitions(spark: SparkSession, table_path: str, staging: str) -> None:
    """Put the staged rows, which already lie in a file for each partition, in place of the partitions they belong to.

    The first rows of a table are moved there as they are. The table keeps the ids of the updates it holds."""
    fs, hstaging = _file_system(spark, staging)
    update_id = hstaging.getName().partition(".")[0]
    if not path_exists(spark, table_path):
        fs.createNewFile(_file_system(spark, _mark(staging, update_id))[1])
        if not fs.rename(hstaging, _file_system(spark, table_path)[1]):
            raise OSError(f"could not move {staging} to {table_path}")
        return
    (spark.read.parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLS).parquet(table_path))
    fs.createNewFile(_file_system(spark, _mark(table_path, update_id))[1])


def _mark(table_path: str, update_id: str) -> str:
    """The empty file in a table that tells that it holds an update."""
    return f"{table_path}/_updates/{update_id}"


def _finish_replacements(spark: SparkSession, table_path: str) -> None:
    """Repeat replacements that an earlier update staged whole but did not finish.

    Their folders belong to another run, so they are marked as done and left."""
    root = f"{table_path}_staging"
    if not path_exists(spark, root):
        return
    fs, hroot = _file_system(spark, root)
    for status in fs.listStatus(hroot):
        staging = f"{root}/{status.getPath().getName()}"
        if status.isDirectory() and path_exists(spark, f"{staging}/_SUCCESS") and not path_exists(spark, f"{staging}.done"):
            _replace_partitions(spark, table_path, staging)
            fs.createNewFile(_file_system(spark, f"{staging}.done")[1])


def with_partitions(df: DataFrame, buckets: int = BUCKETS, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Add the storage partition columns: the month as text and a hash bucket of the series."""
    return df.withColumns({
        MONTH_COL: F.date_format("date", "yyyy_MM"),
        BUCKET_COL: F.pmod(F.xxhash64(*series_keys), F.lit(buckets)).cast("int"),
    })


def upsert(spark: SparkSession, table_path: str, updates: DataFrame, updates_win: bool = False,
           buckets: int = BUCKETS, series_keys: tuple[str, ...] = SERIES_KEYS, update_id: str | None = None) -> None:
    """Merge ``updates`` into the table at ``table_path``.

    With ``updates_win`` an update, one row per key, always replaces the stored row (the caller
    already holds the full current value, as a streaming aggregate does);
    otherwise the latest arrival of all rows of a key wins, and their ``versions`` are added up. ``buckets`` splits each month
    by series so a correction rewrites a fraction of its month; it must stay the
    same for the life of a table. An update whose ``update_id`` (without dots) the table already holds changes nothing.
    Updates of a stored table are computed once."""
    _finish_replacements(spark, table_path)
    if update_id and path_exists(spark, _mark(table_path, update_id)):
        return
    cols = [c for c in updates.columns if c not in PARTITION_COLS]
    computed = with_partitions(updates.select(*cols), buckets, series_keys)
    stored = path_exists(spark, table_path)
    if stored:
        computed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = _with_stored(spark, table_path, computed) if stored else computed.withColumn("_new", F.lit(1))
        staging = f"{table_path}_staging/{update_id or uuid.uuid4().hex}.{uuid.uuid4().hex}"
        _winners(rows, [*series_keys, "date"], updates_win).write.partitionBy(*PARTITION_COLS).parquet(staging)
    finally:
        if stored:
            computed.unpersist()
    _replace_partitions(spark, table_path, staging)
    _delete_own(spark, staging)


def _with_stored(spark: SparkSession, table_path: str, updates: DataFrame) -> DataFrame:
    """The updates, marked by ``_new`` 1, and all stored rows of the partitions they touch."""
    # The touched partitions are few (months in the batch times buckets), so they are listed on the Spark driver
    # and the read of the stored table is pruned to exactly those folders.
    touched = [(r[MONTH_COL], r[BUCKET_COL]) for r in updates.select(*PARTITION_COLS).distinct().collect()]
    pairs = [F.struct(F.lit(m).alias(MONTH_COL), F.lit(b).alias(BUCKET_COL)) for m, b in touched]
    stored = spark.read.parquet(table_path).filter(F.col(MONTH_COL).isin(sorted({m for m, _ in touched})))
    existing = stored.filter(F.struct(F.col(MONTH_COL), F.col(BUCKET_COL)).isin(*pairs))
    # Either side may lack columns: a merge carries no version count, say.
    return existing.withColumn("_new", F.lit(0)).unionByName(updates.withColumn("_new", F.lit(1)), allowMissingColumns=True)


def _winners(rows: DataFrame, keys: list[str], updates_win: bool) -> DataFrame:
    """One row per key, after the one shuffle that brings all rows to their partitions."""
    order = F.struct(F.col("_new")) if updates_win else F.struct(arrival_order(), F.col("_new"))
    values = [c for c in rows.columns if c not in (*keys, *PARTITION_COLS, "_new")]
    added = [c for c in values if c == VERSIONS_COL and not updates_win]
    merged = rows.repartition(*PARTITION_COLS).groupBy(*PARTITION_COLS, *keys).agg(
        F.max_by(F.struct(*(c for c in values if c not in added)), order).alias("v"), *(F.sum(c).alias(c) for c in added))
    return merged.select(*keys, *(F.col(c if c in added else f"v.{c}").alias(c) for c in values), *PARTITION_COLS)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table without its storage partition columns."""
    return spark.read.parquet(table_path).drop(*PARTITION_COLS)
