"""Headed CSV uploads: whole files by one task each, or large files in splits (rows made up for the tests)."""

import pytest

from dailycast.sources.tables import read_uploads_csv, write_uploads_csv
from tests.helpers import uploads


def rows_of(frame) -> list[tuple]:
    return sorted(tuple(r) for r in frame.collect())


def test_a_large_file_is_read_in_splits(spark, tmp_path):
    table = uploads(spark, [(i, 'T "1", x', "2024-01-01", " yes ", "400.00", str(i)) for i in range(3000)])
    path = str(tmp_path / "uploads")
    write_uploads_csv(table.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        whole, split = read_uploads_csv(spark, path), read_uploads_csv(spark, path, line_breaks=False)
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert rows_of(whole) == rows_of(split) == rows_of(table)
        for some in (whole, split):
            assert some.count() == 3000 and rows_of(some.select("orders", "promo")) == rows_of(table.select("orders", "promo"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_written_files_stay_small_enough_for_one_task_each(spark, tmp_path):
    table = uploads(spark, [(i, "T-1", "2024-01-01", "yes\n", "400.00", str(i)) for i in range(250)])
    path = tmp_path / "uploads"
    write_uploads_csv(table.coalesce(1), str(path), file_rows=100)
    assert len(list(path.glob("*.csv"))) == 3 and rows_of(read_uploads_csv(spark, str(path))) == rows_of(table)


def test_a_line_break_in_a_field(spark, tmp_path):
    table = uploads(spark, [(1, "T-1", "2024-01-01", "yes\n", "400.00", "80"), (1, "T-1", "2024-01-02", "0", "400.00", "80")])
    path = str(tmp_path / "uploads")
    write_uploads_csv(table.coalesce(1), path)
    assert rows_of(read_uploads_csv(spark, path)) == rows_of(table)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_uploads_csv(spark, path, line_breaks=False).collect()


@pytest.mark.parametrize("line_breaks", [True, False])
def test_columns_in_another_order_are_never_mixed_up(spark, tmp_path, line_breaks):
    (tmp_path / "a.csv").write_text("shop_id,line_code,orders,visits\n1,A,80,100\n")
    (tmp_path / "b.csv").write_text("shop_id,line_code,visits,orders\n1,A,100,80\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_uploads_csv(spark, str(tmp_path), line_breaks).collect()
