"""Streaming ingestion restarts, the incremental merge and request scoring (rows made up for the tests)."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dailycast.sources import current_table
from dailycast.sources.current_table import latest_per_key, parse_upload_rows, read_current
from dailycast.streaming.jobs import current_state, ingest_uploads, merge_uploads_batch, stream_daily_uploads
from tests.helpers import uploads

T0 = dt.datetime(2024, 1, 2, 6, 0)


def rows_with_arrivals():
    """A series-day sent, re-sent as 85.0, corrected later, plus a late row and an unparseable date."""
    return [
        (1, "A", "2024-01-01", "0", "10", "85", "5", "50", "inbound/a/daily_0102.csv", T0),
        (1, "A", "2024-01-01", "0", "10", "85.0", "5", "50", "inbound/a/resend_0102.csv", T0 + dt.timedelta(hours=1)),
        (1, "A", "2024-01-01", "0", "10", "90", "5", "50", "inbound/a/correction_0105.csv", T0 + dt.timedelta(days=3)),
        (1, "A", "2024-01-02", " yes ", "", "-5", "5", "50", "inbound/a/daily_0103.csv", T0 + dt.timedelta(days=1)),
        (1, "A", "2023-11-20", "1", "12", "12.5", "5", "50", "inbound/a/daily_0103.csv", T0 + dt.timedelta(days=1)),
        (2, "B", "2024-01-01", "1", "nan", "7", "5", "50", "inbound/b/daily_0102.csv", T0),
        (2, "B", "2024-01-01", "1", "nan", "7", "5", "50", "inbound/b/daily_0102.csv", T0),
        (2, "B", "01.01.2024", "1", "3", "7", "5", "50", "inbound/b/daily_0102.csv", T0),
    ]


def test_stream_restart_equals_one_run_and_batch(spark, tmp_path):
    data = uploads(spark, rows_with_arrivals())
    ordered = data.orderBy("received_at").collect()
    half = len(ordered) // 2
    landing = tmp_path / "landing"
    spark.createDataFrame(ordered[:half], data.schema).coalesce(1).write.mode("append").parquet(str(landing))
    table, ckpt = str(tmp_path / "current"), str(tmp_path / "ckpt")
    ingest_uploads(spark, str(landing), table, ckpt, file_glob="*.parquet")
    spark.createDataFrame(ordered[half:], data.schema).coalesce(1).write.mode("append").parquet(str(landing))
    ingest_uploads(spark, str(landing), table, ckpt, file_glob="*.parquet")
    ingest_uploads(spark, str(landing), table, ckpt, file_glob="*.parquet")
    restarted = sorted(read_current(spark, table).collect(), key=lambda r: (r["shop_id"], r["date"]))

    one = tmp_path / "one"
    data.coalesce(1).write.parquet(str(one))
    ingest_uploads(spark, str(one), str(tmp_path / "one_table"), str(tmp_path / "one_ckpt"), file_glob="*.parquet")
    once = sorted(read_current(spark, str(tmp_path / "one_table")).collect(), key=lambda r: (r["shop_id"], r["date"]))
    assert restarted == once

    by_key = {(r["shop_id"], str(r["date"])): r for r in restarted}
    assert len(by_key) == 4
    assert by_key[(1, "2024-01-01")]["orders"] == 90.0 and by_key[(1, "2024-01-01")]["versions"] == 3
    assert by_key[(1, "2024-01-02")]["orders"] is None and by_key[(1, "2024-01-02")]["orders_invalid"] == 1
    assert by_key[(1, "2024-01-02")]["promo"] == 1
    assert by_key[(1, "2023-11-20")]["orders_invalid"] == 1
    assert by_key[(2, "2024-01-01")]["versions"] == 2 and by_key[(2, "2024-01-01")]["planned_ad_spend_pln"] is None
    batch = latest_per_key(parse_upload_rows(data).filter(F.col("date").isNotNull())).collect()
    assert {(r["shop_id"], str(r["date"]), r["orders"]) for r in batch} == {
        (k[0], k[1], v["orders"]) for k, v in by_key.items()}


def test_merge_newest_wins_and_replay_changes_nothing(spark, tmp_path):
    data = uploads(spark, rows_with_arrivals())
    cutoff = T0 + dt.timedelta(hours=2)
    earlier = data.filter(F.col("received_at") < F.lit(cutoff))
    later = data.filter(F.col("received_at") >= F.lit(cutoff))
    table = str(tmp_path / "current")
    merge_uploads_batch(spark, table, earlier)
    merged = merge_uploads_batch(spark, table, later)
    first = sorted(merged.collect(), key=lambda r: (r["shop_id"], r["date"]))
    again = sorted(merge_uploads_batch(spark, table, later).collect(), key=lambda r: (r["shop_id"], r["date"]))
    assert first == again
    whole = latest_per_key(parse_upload_rows(data).filter(F.col("date").isNotNull()))
    want = {(r["shop_id"], str(r["date"])): (r["orders"], r["source_file"]) for r in whole.collect()}
    assert {(r["shop_id"], str(r["date"])): (r["orders"], r["source_file"]) for r in first} == want
    got = {(r["shop_id"], str(r["date"])): r["orders"] for r in first}
    assert got[(1, "2024-01-01")] == 90.0 and len(got) == 4
    stale = merge_uploads_batch(spark, table, earlier)
    assert {(r["shop_id"], str(r["date"])): r["orders"] for r in stale.collect()} == got


def test_streaming_aggregate_plan_has_no_python(spark, tmp_path):
    data = uploads(spark, rows_with_arrivals())
    data.coalesce(1).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(data.schema).parquet(str(tmp_path / "in"))
    plan = current_state(stream)._jdf.queryExecution().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_rocksdb_state_gives_the_same_table(spark, tmp_path):
    data = uploads(spark, rows_with_arrivals())
    data.coalesce(1).write.parquet(str(tmp_path / "in"))
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    try:
        ingest_uploads(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c"), rocksdb_state=True)
    finally:
        if before:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
        else:
            spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    got = {(r["shop_id"], str(r["date"])): (r["orders"], r["versions"]) for r in read_current(spark, str(tmp_path / "t")).collect()}
    assert got[(1, "2024-01-01")] == (90.0, 3) and len(got) == 4


def test_no_stored_row_is_lost_when_replacing_partitions_fails(spark, tmp_path, monkeypatch):
    data = uploads(spark, rows_with_arrivals())
    table = str(tmp_path / "current")
    before = {(r["shop_id"], r["date"]) for r in merge_uploads_batch(spark, table, data).collect()}

    def lose_partitions(spark, table_path, staging):
        """Stored partitions are gone, and the new files have not arrived: what a write leaves that stops halfway."""
        monkeypatch.setattr(current_table, "_replace_partitions", replace)
        rest = spark.read.parquet(staging).filter(F.col("shop_id") == 2)
        rest.write.mode("overwrite").partitionBy("month", "bucket").parquet(table_path)
        raise OSError("stopped")

    replace = current_table._replace_partitions
    monkeypatch.setattr(current_table, "_replace_partitions", lose_partitions)
    with pytest.raises(OSError):
        merge_uploads_batch(spark, table, data)
    later = uploads(spark, [(3, "C", "2024-01-09", "0", "10", "5")])
    after = {(r["shop_id"], r["date"]) for r in merge_uploads_batch(spark, table, later).collect()}
    assert after == before | {(3, dt.date(2024, 1, 9))}


def test_a_table_of_part_files_streams_like_one_file(spark, workspace, tmp_path):
    data = uploads(spark, rows_with_arrivals())
    data.repartition(3).write.parquet(str(tmp_path / "in" / "daily_uploads.parquet"))
    got = stream_daily_uploads(spark, str(tmp_path / "in"), str(tmp_path / "run"))
    assert got.count() == 4


def test_replaced_partitions_are_staged_as_they_will_lie(spark, tmp_path, monkeypatch):
    """The rows are shuffled to their partitions once, before they are staged."""
    staged, replace = [], current_table._replace_partitions

    def look(spark, table_path, staging):
        staged.append({f.parent.parent.name for f in Path(staging).glob("month=*/bucket=*/*.parquet")})
        replace(spark, table_path, staging)

    monkeypatch.setattr(current_table, "_replace_partitions", look)
    data = uploads(spark, rows_with_arrivals())
    merge_uploads_batch(spark, str(tmp_path / "current"), data)
    assert staged == [{"month=2023_11", "month=2024_01"}]


def test_the_stream_keeps_no_copy_of_the_table_and_repeats_no_batch(spark, tmp_path):
    """A batch that is run again after a stop, before the checkpoint has noted its end, counts once."""
    uploads(spark, rows_with_arrivals()).coalesce(1).write.parquet(str(tmp_path / "in"))
    table, ckpt = str(tmp_path / "t"), tmp_path / "c"
    ingest_uploads(spark, str(tmp_path / "in"), table, str(ckpt))
    assert not (ckpt / "current" / "state").exists()
    first = sorted(map(tuple, read_current(spark, table).collect()), key=str)
    for f in list((ckpt / "current" / "commits").glob("*0*")):
        f.unlink()
    ingest_uploads(spark, str(tmp_path / "in"), table, str(ckpt))
    assert sorted(map(tuple, read_current(spark, table).collect()), key=str) == first
