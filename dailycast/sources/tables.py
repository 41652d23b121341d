"""Reading the input tables and writing job output.

Inputs are Parquet tables named ``<name>.parquet`` in one folder. Uploads and
the calendar are kept as text at read time; typing happens in the cleaners,
where bad values can be reported instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.sources.workspace import is_folder, path_exists
from dailycast.spec import DATA_FIELDS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; an absent table raises ``FileNotFoundError``."""
    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return spark.read.parquet(path)


def landing_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern by which a stream finds a table's files: one file, or a folder of part files."""
    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    if is_folder(spark, path):
        return path, "*.parquet"
    return data_dir, f"{name}.parquet"


def uploads_as_text(df: DataFrame) -> DataFrame:
    """Daily uploads with every data field as text; other columns kept as they are."""
    cols = []
    for name in df.columns:
        if name in DATA_FIELDS:
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads_as_text(read_table(spark, data_dir, "daily_uploads"))


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "calendar_days")
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_uploads_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read headed UTF-8 CSV uploads with every data field as text, columns bound by name.

    Quoted fields may hold commas, quotes and line breaks; outer white space is
    kept (it matters to the cleaning rules); an empty field is missing. A
    malformed file fails the read instead of silently dropping rows; an absent
    one raises ``FileNotFoundError``. In a folder of files, one whose columns
    stand in another order fails the read too.

    Each file is read by one task, as a line break may belong to a quoted field.
    With ``line_breaks=False`` no field may hold one; large files are then read
    in splits, and a file that breaks the promise fails the read."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    options = {**CSV_OPTIONS, "multiLine": line_breaks, "inferSchema": False, "enforceSchema": False, "mode": "FAILFAST"}
    raw = spark.read.options(**options).csv(path)
    typed = raw
    if "shop_id" in raw.columns:
        typed = typed.withColumn("shop_id", F.col("shop_id").try_cast("bigint"))
    if "received_at" in raw.columns:
        typed = typed.withColumn("received_at", F.col("received_at").try_cast("timestamp_ntz"))
    return uploads_as_text(typed)


#: Rows in a written CSV file, about 60 MB: one task reads a whole file when fields may hold line breaks.
CSV_FILE_ROWS = 500_000


def write_uploads_csv(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> None:
    """Write uploads as headed CSV files of at most ``file_rows`` rows that ``read_uploads_csv`` reads back unchanged."""
    df.write.mode("overwrite").option("maxRecordsPerFile", file_rows).options(**CSV_OPTIONS).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)


def write_csv_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace a headed CSV report. Small reports are written as one file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace a Parquet table and return it read back, which also cuts the lineage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # a partitioned table without rows has no file to take the schema from
    reader = df.sparkSession.read.schema(df.schema) if partition_by else df.sparkSession.read
    return reader.parquet(path)
