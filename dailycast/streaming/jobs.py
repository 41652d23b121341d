"""Structured Streaming jobs: upload ingestion into the current daily table, and request scoring.

``stream_daily_uploads`` reads upload files as they land. ``foreachBatch`` merges
the rows of each micro-batch into the current table, partitioned by month and
series bucket, which itself holds the latest arrival and the number of versions
per (series, date). So the stream needs no state of its own, and late rows are
never dropped. A stop and restart resumes from the checkpoint with no row lost
or counted twice: the table knows which micro-batches it holds.

``stream_forecast_scoring`` scores forecast requests with one frozen model
for the whole run and appends to a Parquet sink whose commit log makes each
request land exactly once across restarts.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.functions import parse_date
from dailycast.sources.current_table import (
    CURRENT_COLUMNS,
    VERSIONS_COL,
    arrival_order,
    latest_per_key,
    parse_upload_rows,
    read_current,
    upsert,
)
from dailycast.sources.tables import landing_files, uploads_as_text
from dailycast.sources.workspace import workspace_path
from dailycast.spec import SERIES_KEYS


def upload_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                  files_per_trigger: int | None = None) -> DataFrame:
    """Upload files landing in ``landing_dir`` as a stream with the uploads' schema."""
    sample = spark.read.option("pathGlobFilter", file_glob).parquet(landing_dir)
    reader = spark.readStream.schema(sample.schema).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return uploads_as_text(reader.parquet(landing_dir))


def current_state(stream: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Streaming aggregate: latest arrival per series-day and its version count."""
    parsed = parse_upload_rows(stream)
    valid = parsed.filter(F.col("date").isNotNull())
    value_cols = [c for c in CURRENT_COLUMNS if c not in (*series_keys, "date")]
    agg = valid.groupBy(*series_keys, "date").agg(
        F.max_by(F.struct(*value_cols), arrival_order()).alias("v"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(*series_keys, "date", *[F.col(f"v.{c}").alias(c) for c in value_cols], "versions")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ingest_uploads(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                   file_glob: str = "*.parquet", files_per_trigger: int | None = None,
                   quarantine_path: str | None = None, rocksdb_state: bool = False) -> None:
    """Run the ingestion stream until every landed file is processed (restartable).

    With ``rocksdb_state`` the stream also keeps the current value of every key, in RocksDB, and replaces what the table
    has for it, whoever else writes there. This is a session setting and must
    not change between restarts of the same checkpoint."""
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    stream = upload_stream(spark, landing_dir, file_glob, files_per_trigger)
    quarantine = quarantine_path or table_path + "_quarantine"

    def replace_batch(batch: DataFrame, epoch_id: int) -> None:
        upsert(spark, table_path, batch, updates_win=True)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        stream_id = json.loads(spark.read.text(f"{checkpoint_dir}/current/metadata").first()[0])["id"]
        rows = parse_upload_rows(batch).filter(F.col("date").isNotNull()).withColumn(VERSIONS_COL, F.lit(1).cast("bigint"))
        upsert(spark, table_path, rows, update_id=f"{stream_id}-{epoch_id}")

    def quarantine_batch(batch: DataFrame, epoch_id: int) -> None:
        bad = batch.filter(F.col("date_parsed").isNull()).drop("date_parsed")
        bad.write.mode("overwrite").parquet(f"{quarantine}/epoch={epoch_id}")

    current = current_state(stream).writeStream.outputMode("update") if rocksdb_state else stream.writeStream
    current_query = (
        current.option("checkpointLocation", f"{checkpoint_dir}/current")
        .foreachBatch(replace_batch if rocksdb_state else merge_batch).trigger(availableNow=True).start()
    )
    bad_rows = stream.withColumn("date_parsed", parse_date("date"))
    quarantine_query = (
        bad_rows.writeStream.option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .foreachBatch(quarantine_batch).trigger(availableNow=True).start()
    )
    current_query.awaitTermination()
    quarantine_query.awaitTermination()


def stream_daily_uploads(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Ingest the uploads table as a stream into a current daily table; latest arrival per series-day wins."""
    base = run_dir or workspace_path(spark, "streams", "daily_uploads", uuid.uuid4().hex)
    landing, files = landing_files(spark, data_dir, "daily_uploads")
    ingest_uploads(spark, landing, f"{base}/current", f"{base}/checkpoint", file_glob=files)
    return read_current(spark, f"{base}/current").select(*CURRENT_COLUMNS, "versions")


def merge_uploads_batch(spark: SparkSession, table_path: str, batch: DataFrame,
                        quarantine_path: str | None = None) -> DataFrame:
    """Merge a batch of raw uploads into the current table; the newer arrival wins per key. Idempotent.

    Rows whose date does not parse are written as they came to a folder of
    their own for each merge, ``merge=...`` in the quarantine folder. Returns
    the merged table."""
    raw = uploads_as_text(batch)
    parsed = parse_upload_rows(raw)
    bad = raw.filter(parse_date("date").isNull())
    bad.write.parquet(f"{quarantine_path or table_path + '_quarantine'}/merge={uuid.uuid4().hex}")
    latest = latest_per_key(parsed.filter(F.col("date").isNotNull()))
    upsert(spark, table_path, latest, updates_win=False)
    return read_current(spark, table_path).select(*CURRENT_COLUMNS)


def request_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                   files_per_trigger: int | None = None) -> DataFrame:
    sample = spark.read.option("pathGlobFilter", file_glob).parquet(landing_dir)
    reader = spark.readStream.schema(sample.schema).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def score_request_stream(spark: SparkSession, landing_dir: str, sink_path: str, checkpoint_dir: str, model,
                         median: float, training_max: float, file_glob: str = "*.parquet",
                         files_per_trigger: int | None = None) -> None:
    """Score every landed request once with the given frozen model and append to the sink."""
    from dailycast.plans.forecasting import score_requests
    stream = request_stream(spark, landing_dir, file_glob, files_per_trigger)
    scored = score_requests(stream, model, median, training_max)
    query = (scored.writeStream.format("parquet").option("path", sink_path)
             .option("checkpointLocation", checkpoint_dir).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_forecast_scoring(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Score the forecast requests as a stream with the frozen depth-3 model."""
    from dailycast.plans.forecasting import frozen_request_model
    model, median, training_max = frozen_request_model(spark, data_dir)
    base = run_dir or workspace_path(spark, "streams", "forecast_requests", uuid.uuid4().hex)
    landing, files = landing_files(spark, data_dir, "forecast_requests")
    score_request_stream(spark, landing, f"{base}/scored", f"{base}/checkpoint", model, median, training_max, file_glob=files)
    return spark.read.parquet(f"{base}/scored")
