"""Reports and evaluation operators on small frames built here (values made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailycast.operators import evaluation as E
from dailycast.operators import reports as R
from dailycast.operators import scoring as SC
from dailycast.operators.checks import DataCheckError
from dailycast.operators.splits import audit_split_ranges
from dailycast.sources.current_table import parse_upload_rows
from tests.helpers import uploads

DAILY = ("shop_id bigint, line_code string, date date, promo int, planned_ad_spend_pln double, orders double, "
         "day_of_week int, split string, orders_invalid int")


def daily(spark, values, promo=None, dows=None):
    start = dt.date(2024, 1, 1)
    rows = []
    for i, v in enumerate(values):
        d = start + dt.timedelta(days=i)
        rows.append((1, "T", d, (promo[i] if promo else 0), 100.0, v, (dows[i] if dows else d.weekday()), "train", 0))
    return spark.createDataFrame(rows, DAILY)


def test_null_is_never_averaged_as_zero(spark):
    out = {r["column"]: r for r in R.null_aware_mean(daily(spark, [8.0, 10.0, None]), columns=("orders",)).collect()}
    assert (out["orders"]["rows"], out["orders"]["non_null"], out["orders"]["mean"]) == (3, 2, 9.0)


def test_describe_and_outlier_sensitivity(spark):
    df = daily(spark, [8.0, 10.0, 10.0, 12.0, 15.0, 65.0])
    d = R.describe_measure(df).first()
    assert (d["count"], d["sum"], d["mean"], d["median"]) == (6, 120.0, 20.0, 11.0)
    o = {r["measure"]: (r["with_value"], r["without_value"]) for r in R.outlier_sensitivity(df).collect()}
    assert o["mean"] == (20.0, 11.0) and o["median"] == (11.0, 10.0) and o["max"] == (65.0, 15.0)


def test_series_without_targets_has_count_zero_and_nulls(spark):
    d = R.describe_measure(daily(spark, [None, None])).first()
    assert (d["count"], d["sum"], d["mean"], d["median"]) == (0, None, None, None)


def test_overall_mean_is_weighted_not_mean_of_means(spark):
    df = daily(spark, [10.0] * 2 + [20.0] * 8, dows=[0] * 2 + [1] * 8)
    r = R.weighted_mean_check(df).first()
    assert r["weighted_mean"] == 18.0 and r["mean_of_means"] == 15.0 and r["sums_match"]


def test_histogram_edges(spark):
    out = {r["bin"]: r for r in R.target_histogram(daily(spark, [29.9, 30.0, 139.9, 140.0, 140.1, None])).collect()}
    assert len(out) == 11
    assert out[1]["rows"] == 1 and out[11]["rows"] == 2 and sum(r["rows"] for r in out.values()) == 3
    assert out[1]["is_modal"] is False and out[11]["is_modal"] is True
    assert out[1]["bin_low"] == 30.0 and out[11]["bin_high"] == 140.0


def test_top_days_break_ties_by_earlier_date(spark):
    out = R.top_days(daily(spark, [5.0, 9.0, 9.0, 1.0, 9.0, None, 7.0, 2.0]), 3).collect()
    assert [(r["rank"], str(r["date"]), r["orders"]) for r in out] == [
        (1, "2024-01-02", 9.0), (2, "2024-01-03", 9.0), (3, "2024-01-05", 9.0)]


def test_series_date_gaps(spark):
    rows = [(1, "T", dt.date(2024, 1, d), 0, 1.0, 1.0, 0, "train", 0) for d in (1, 2, 5, 6, 10)]
    r = R.series_date_gaps(spark.createDataFrame(rows, DAILY)).first()
    assert (r["present_days"], r["missing_days"], r["longest_gap"]) == (5, 5, 3)


def test_group_uplift_and_domain_check(spark):
    df = daily(spark, [10.0, 20.0, 30.0, 40.0], promo=[0, 1, 0, 1], dows=[0, 5, 0, 5])
    u = {r["comparison"]: r for r in R.group_uplift(df).collect()}
    assert u["promo"]["difference"] == 10.0 and u["promo"]["ratio"] == 1.5 and u["promo"]["pct_uplift"] == 50.0
    g = R.group_domain_check(daily(spark, [1.0, 2.0], promo=[0, 0])).first()
    assert list(g["missing_groups"]) == [1] and not g["passed"]


def test_monthly_extremes_take_the_earliest_date_of_ties(spark):
    df = daily(spark, [5.0, 2.0, 9.0, 2.0, 9.0])
    rows = {r["month"]: r for r in R.monthly_extremes(df).collect()}
    m = rows["2024-01"]
    assert (m["min_orders"], str(m["min_date"]), m["max_orders"], str(m["max_date"])) == (2.0, "2024-01-02", 9.0,
                                                                                        "2024-01-03")
    assert rows["total"]["total_days"] == 5


def test_mae_example(spark):
    rows = [("m", "validation", 10.0, 12.0), ("m", "validation", 20.0, 18.0), ("m", "validation", 30.0, 33.0),
            ("m", "validation", None, 50.0)]
    df = spark.createDataFrame(rows, "model string, split string, orders double, forecast double")
    r = {x["split"]: x for x in E.mae_table(df, ("m",)).collect()}
    assert r["validation"]["mae"] == pytest.approx(7 / 3) and r["validation"]["evaluated_days"] == 3
    assert r["test"]["mae"] is None and r["test"]["evaluated_days"] == 0


def test_ledger_upsert_is_idempotent_and_works_without_a_ledger(spark, tmp_path):
    ledger = spark.createDataFrame(
        [("a", "train", 1.0, 5, "p", "v1", 0.1, 0.1, None), ("a", "test", 2.0, 5, "p", "v1", None, 0.1, None),
         ("a", "test", 3.0, 5, "p", "v2", None, 0.1, None), ("a", "train", 1.0, 5, "p", "v1", 0.1, 0.1, None)],
        "model string, split string, mae double, evaluated_days bigint, parameters string, data_version string, "
        "fit_time_seconds double, predict_time_seconds double, recorded_at timestamp")
    new = spark.createDataFrame([("a", "test", 9.0, 7)], "model string, split string, mae double, evaluated_days bigint")
    once = E.upsert_test_rows(ledger, new)
    twice = E.upsert_test_rows(once, new)
    key = lambda r: (r["split"], r["mae"])
    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)
    assert sorted((r["split"], r["mae"]) for r in once.collect()) == [("test", 9.0), ("train", 1.0), ("train", 1.0)]
    assert [(r["split"], r["mae"]) for r in E.upsert_test_rows(None, new).collect()] == [("test", 9.0)]
    path = str(tmp_path / "ledger")
    E.write_ledger(once, path)
    E.replace_ledger_partition(E.upsert_test_rows(None, new.withColumn("mae", F.lit(4.0))), path)
    stored = sorted((r["split"], r["mae"]) for r in spark.read.parquet(path).collect())
    assert stored == [("test", 4.0), ("train", 1.0), ("train", 1.0)]


def test_split_audit_rejects_overlap_and_wrong_order():
    ok = [{"split": "train", "first_date": dt.date(2024, 1, 1), "last_date": dt.date(2024, 1, 31)},
          {"split": "test", "first_date": dt.date(2024, 3, 1), "last_date": dt.date(2024, 3, 31)}]
    audit_split_ranges(ok)
    bad = [{"split": "train", "first_date": dt.date(2024, 1, 1), "last_date": dt.date(2024, 2, 5)},
           {"split": "validation", "first_date": dt.date(2024, 2, 5), "last_date": dt.date(2024, 3, 1)}]
    with pytest.raises(DataCheckError):
        audit_split_ranges(bad)


def test_request_checks_reject_in_order(spark):
    # Made-up requests covering each rejection reason.
    rows = [(1, "2026-1-7", "1", "100"), (2, "2026-13-01", "1", "100"), (3, "2026-01-07", " yes ", "100"),
            (4, "2026-01-07", "0", "n/a"), (5, "2026-01-07", "0", "-3"), (6, "2026-01-07", "0", ""),
            (7, "tomorrow", "2", "-1"), (8, "2026-01-07", "1", "0")]
    df = spark.createDataFrame(rows, "request_id bigint, date string, promo string, planned_ad_spend_pln string")
    got = {r["request_id"]: r["reason"] for r in SC.request_checks(df).collect()}
    assert got == {1: None, 2: "bad_date", 3: "bad_promo", 4: "bad_budget", 5: "negative_budget", 6: None,
                   7: "bad_date", 8: None}
    flags = {r["request_id"]: r for r in SC.request_flags(df, 50.0).collect()}
    assert flags[6]["imputed"] and not flags[6]["rejected"]
    assert flags[1]["extrapolated"] and not flags[8]["extrapolated"] and flags[8]["budget"] == 0.0
    assert flags[4]["unparsable"] and flags[5]["rejected"]


@pytest.mark.parametrize("separator", ["\u2028", "\x85"])
def test_a_number_before_a_line_separator_is_text(spark, separator):
    rows = [(1, "2026-01-05", "1", f"12{separator}"), (2, "2026-01-05", "1", "12\n")]
    df = spark.createDataFrame(rows, "request_id bigint, date string, promo string, planned_ad_spend_pln string")
    assert {r["request_id"]: r["reason"] for r in SC.request_checks(df).collect()} == {1: "bad_budget", 2: None}
    parsed = parse_upload_rows(uploads(spark, [(1, "A", "2024-01-01", "0", f"12{separator}", f"7{separator}")])).first()
    assert parsed["orders"] is None and parsed["planned_ad_spend_pln"] is None
