"""Late-arrival measurement and the strict promo-group check on rows made up for the tests."""

import datetime as dt

import pytest

from dailycast.operators import reports as R
from dailycast.operators.checks import DataCheckError, raise_if_any
from dailycast.plans import quality as Q
from tests.helpers import UPLOAD_SCHEMA


def test_late_arrivals_per_shop_and_month(spark, tmp_path):
    t = dt.datetime
    rows = [
        (1, "A", "2024-01-01", "0", "1", "1", "1", "1", "f1", t(2024, 1, 2, 5)),
        (1, "A", "2024-01-02", "0", "1", "1", "1", "1", "f2", t(2024, 1, 12, 5)),
        (1, "A", "2024-01-03", "0", "1", "1", "1", "1", "f3", t(2024, 1, 2, 23)),
        (1, "A", "2024-01-03", "0", "1", "1", "1", "1", "f3", t(2024, 1, 2, 23)),
        (1, "A", "2024-13-01", "0", "1", "1", "1", "1", "f4", t(2024, 1, 2, 5)),
        (2, "B", "2024-02-01", "0", "1", "1", "1", "1", "f5", t(2024, 2, 4, 0)),
    ]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, UPLOAD_SCHEMA).coalesce(1).write.parquet(str(folder / "daily_uploads.parquet"))
    out = {(r["shop_id"], r["month"]): r for r in Q.late_arrival_report(spark, str(folder)).collect()}
    jan = out[(1, "2024-01")]
    assert (jan["rows"], jan["late_rows"], jan["max_lag_days"]) == (4, 1, 10)
    assert jan["late_share"] == 0.25
    feb = out[(2, "2024-02")]
    assert (feb["rows"], feb["late_rows"], feb["max_lag_days"]) == (1, 1, 3)
    assert len(out) == 2


def test_strict_promo_group_check_raises(spark):
    schema = "shop_id bigint, line_code string, date date, promo int, orders double, day_of_week int"
    df = spark.createDataFrame([(1, "A", dt.date(2024, 1, 1), 0, 1.0, 0), (1, "A", dt.date(2024, 1, 2), 1, 2.0, 1),
                                (2, "B", dt.date(2024, 1, 1), 0, 1.0, 0)], schema)
    out = R.group_domain_check(df)
    assert {r["shop_id"]: r["passed"] for r in out.collect()} == {1: True, 2: False}
    with pytest.raises(DataCheckError):
        raise_if_any(out.filter("NOT passed"), lambda rs: "promo groups")
