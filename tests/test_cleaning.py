"""Strict and lenient cleaning on small frames built here (all values made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql.functions import broadcast

from dailycast.operators import quality as Q
from dailycast.operators.checks import DataCheckError, raise_if_any
from dailycast.operators.cleaning import LenientCleaning, StrictCleaning, dedup_counts
from dailycast.operators.contracts import require_schema
from dailycast.operators.joins import calendar_enrich, type_calendar, validate_calendar
from dailycast.plans import quality
from dailycast.spec import REQUIRED_UPLOAD_COLUMNS
from tests.helpers import calendar, three_days, uploads

START = dt.date(2023, 12, 1)


@pytest.fixture()
def cal(spark):
    return validate_calendar(calendar(spark, START, 120))


def clean(spark, rows, cal):
    return StrictCleaning(uploads(spark, rows), cal)


def by_date(df):
    return {str(r["date"]): r for r in df.collect()}


def test_negative_orders_become_unknown_and_flagged(spark, cal):
    c = clean(spark, three_days(middle_orders="-5"), cal)
    rows = by_date(c.daily)
    assert len(rows) == 3
    assert rows["2024-01-02"]["orders"] is None and rows["2024-01-02"]["orders_invalid"] == 1
    assert rows["2024-01-01"]["orders_invalid"] == 0
    stats = c.stats.first()
    assert (stats["negative_orders"], stats["fractional_orders"], stats["orders_invalid"]) == (1, 0, 1)


def test_fractional_orders_become_unknown_and_flagged(spark, cal):
    c = clean(spark, three_days(middle_orders="12.5"), cal)
    row = by_date(c.daily)["2024-01-02"]
    assert row["orders"] is None and row["orders_invalid"] == 1
    assert c.stats.first()["fractional_orders"] == 1


def test_minus_two_and_a_half_counts_as_both_but_flags_once(spark, cal):
    c = clean(spark, three_days(middle_orders="-2.5"), cal)
    s = c.stats.first()
    assert (s["negative_orders"], s["fractional_orders"], s["orders_invalid"], s["missing_orders"]) == (1, 1, 1, 1)


def test_zero_orders_and_budget_stay_zero(spark, cal):
    c = clean(spark, three_days(middle_orders="0", middle_budget="0"), cal)
    row = by_date(c.daily)["2024-01-02"]
    assert row["orders"] == 0.0 and row["planned_ad_spend_pln"] == 0.0 and row["orders_invalid"] == 0


@pytest.mark.parametrize("bad_date", ["2024-02-30", "02.01.2024", "", "2024-01-02x", "2023-13-01"])
def test_bad_date_quarantines_the_series(spark, cal, bad_date):
    c = clean(spark, three_days(middle_date=bad_date), cal)
    assert c.daily.count() == 0
    assert c.quarantined.first()["reason"] == "date_format"
    with pytest.raises(DataCheckError):
        raise_if_any(Q.date_parse_check(uploads(spark, three_days(middle_date=bad_date))), lambda rs: "bad dates")


def test_short_month_and_day_are_valid_dates(spark, cal):
    c = clean(spark, three_days(middle_date="2024-1-2"), cal)
    assert "2024-01-02" in by_date(c.daily)


def test_negative_budget_quarantines_and_raises(spark, cal):
    rows = three_days(middle_budget="-150.00")
    assert clean(spark, rows, cal).quarantined.first()["reason"] == "budget_negative"
    bad = Q.negative_budget_check(uploads(spark, rows)).collect()
    assert [(r["budget"], r["rows"]) for r in bad] == [(-150.0, 1)]


def test_minus_zero_budget_is_not_negative(spark, cal):
    rows = three_days(middle_budget="-0")
    assert Q.negative_budget_check(uploads(spark, rows)).count() == 0
    assert clean(spark, rows, cal).quarantined.count() == 0


@pytest.mark.parametrize("column,text", [("planned_ad_spend_pln", "brak"), ("planned_ad_spend_pln", "1 200,50"),
                                         ("orders", "1d"), ("orders", "twelve"), ("orders", "NULL"),
                                         ("orders", "12\u2028"), ("planned_ad_spend_pln", "12\x85")])
def test_text_in_numeric_columns_is_named(spark, cal, column, text):
    rows = three_days(middle_budget=text) if column == "planned_ad_spend_pln" else three_days(middle_orders=text)
    out = Q.numeric_text_check(uploads(spark, rows)).collect()
    assert [(r["column"], r["value"]) for r in out] == [(column, text)]
    reason = clean(spark, rows, cal).quarantined.first()["reason"]
    assert reason == ("budget_text" if column == "planned_ad_spend_pln" else "orders_text")


@pytest.mark.parametrize("missing", [None, "", "  ", "nan", "NaN", " NAN "])
def test_missing_markers_are_missing_not_text(spark, cal, missing):
    c = clean(spark, three_days(middle_orders=missing), cal)
    row = by_date(c.daily)["2024-01-02"]
    assert row["orders"] is None and row["orders_invalid"] == 0


def test_promo_tokens(spark, cal):
    c = clean(spark, three_days(middle_promo=" YES\t"), cal)
    assert by_date(c.daily)["2024-01-02"]["promo"] == 1
    assert c.stats.first()["yes_promo"] == 1
    for token in ("no", "", "2", "true", "1.0", None):
        assert clean(spark, three_days(middle_promo=token), cal).quarantined.first()["reason"] == "promo_domain"


def test_promo_normalize_values(spark):
    df = uploads(spark, [(1, "T", "2024-01-01", t, "1", "1") for t in (" yes ", "YES\t", "1", "0", "no", None, "1.0")])
    got = {r["token"]: (r["normalized"], r["value"], r["rows"]) for r in Q.promo_normalize(df).collect()}
    assert got[" yes "] == ("yes", 1, 1) and got["YES\t"] == ("yes", 1, 1)
    assert got["no"][1] is None and got[None] == (None, None, 1) and got["1.0"][1] is None


def test_duplicates_compare_numbers_by_value(spark, cal):
    rows = three_days() + [(1, "T-1", "2024-01-02", "0", "500.0", "90.0"), (1, "T-1", "2024-01-02", "0", "500", "90")]
    counts = dedup_counts(uploads(spark, rows)).first()
    assert (counts["raw_rows"], counts["kept_rows"], counts["duplicates_removed"]) == (5, 3, 2)
    c = clean(spark, rows, cal)
    assert c.daily.count() == 3 and c.stats.first()["duplicates_removed"] == 2


def test_all_missing_forms_are_equal_for_duplicates(spark):
    rows = [(1, "T", "2024-01-01", "0", None, "5"), (1, "T", "2024-01-01", "0", "", "5"),
            (1, "T", "2024-01-01", "0", "nan", "5")]
    assert dedup_counts(uploads(spark, rows)).first()["kept_rows"] == 1


def test_yes_and_one_on_the_same_day_conflict(spark, cal):
    rows = three_days() + [(1, "T-1", "2024-01-03", "yes", "600.00", "100")]
    c = clean(spark, rows, cal)
    q = c.quarantined.first()
    assert q["reason"] == "date_conflict" and q["bad_rows"] == 2
    conflicts = Q.date_conflicts(uploads(spark, rows)).collect()
    assert [(str(r["date"]), r["rows"], r["surplus_rows"]) for r in conflicts] == [("2024-01-03", 2, 1)]


def test_two_series_sharing_dates_are_cleaned_apart(spark, cal):
    rows = three_days(shop=1, line="A") + three_days(shop=2, line="A", middle_budget="-1")
    c = clean(spark, rows, cal)
    assert {(r["shop_id"], r["line_code"]) for r in c.daily.collect()} == {(1, "A")}
    assert [(r["shop_id"], r["reason"]) for r in c.quarantined.collect()] == [(2, "budget_negative")]


def test_first_broken_rule_wins(spark, cal):
    rows = three_days(middle_promo="no", middle_budget="-5", middle_orders="x")
    assert clean(spark, rows, cal).quarantined.first()["reason"] == "promo_domain"


def test_date_outside_calendar_quarantines_last(spark, cal):
    rows = three_days() + [(1, "T-1", "2204-03-01", "0", "1", "1")]
    q = clean(spark, rows, cal).quarantined.first()
    assert (q["reason"], q["bad_rows"]) == ("calendar_coverage", 1)


def test_schema_contract_names_missing_columns(spark):
    df = uploads(spark, three_days()).drop("orders", "promo")
    with pytest.raises(DataCheckError, match=r"\['orders', 'promo'\]"):
        require_schema(df, "input", REQUIRED_UPLOAD_COLUMNS)
    with pytest.raises(DataCheckError, match="empty"):
        require_schema(uploads(spark, three_days()).limit(0), "input", REQUIRED_UPLOAD_COLUMNS)


def test_calendar_with_repeated_or_missing_date_fails_before_join(spark):
    with pytest.raises(DataCheckError, match="repeated"):
        validate_calendar(calendar(spark, START, 60, repeat=(dt.date(2024, 1, 2),)))
    rows = uploads(spark, three_days())
    cleaned = StrictCleaning(rows, validate_calendar(calendar(spark, START, 60))).pre_join
    holey = type_calendar(calendar(spark, START, 60, skip=(dt.date(2024, 1, 2),)))
    with pytest.raises(DataCheckError, match="missing from the calendar"):
        calendar_enrich(cleaned, holey)
    dup = type_calendar(calendar(spark, START, 60, repeat=(dt.date(2024, 1, 2),)))
    with pytest.raises(DataCheckError, match="not unique"):
        calendar_enrich(cleaned, dup)


def test_calendar_enrich_replaces_an_existing_weekday(spark, cal):
    rows = StrictCleaning(uploads(spark, three_days()), cal).pre_join.withColumn("day_of_week", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit(99))
    out = calendar_enrich(rows, cal)
    assert sorted(r["day_of_week"] for r in out.collect()) == [0, 1, 2]
    assert "is_weekend" not in out.columns


def test_lenient_cleaner_keeps_fractions_and_any_integer_promo(spark):
    rows = [(1, "T", "2024-01-01", "2", "brak", "12.5"), (1, "T", "2024-01-02", " yes ", "-150", "-5"),
            (1, "T", "2024-01-02", " yes ", "-150", "-5")]
    c = LenientCleaning(uploads(spark, rows))
    got = {str(r["date"]): r for r in c.cleaned.collect()}
    assert got["2024-01-01"]["promo"] == 2 and got["2024-01-01"]["orders"] == 12.5
    assert got["2024-01-01"]["planned_ad_spend_pln"] is None
    assert got["2024-01-02"]["promo"] == 1 and got["2024-01-02"]["orders"] is None
    assert got["2024-01-02"]["orders_invalid"] == 1 and got["2024-01-02"]["planned_ad_spend_pln"] == -150.0
    counters = c.counters.first()
    assert (counters["duplicates_removed"], counters["negative_orders"]) == (1, 1)


def test_cleaning_twice_changes_nothing(spark, cal):
    c = clean(spark, three_days(middle_orders="-5"), cal)
    first = c.daily
    again_rows = [(r["shop_id"], r["line_code"], str(r["date"]), str(r["promo"]),
                   None if r["planned_ad_spend_pln"] is None else str(r["planned_ad_spend_pln"]),
                   None if r["orders"] is None else str(r["orders"])) for r in first.collect()]
    second = clean(spark, again_rows, cal).daily
    key = lambda r: str(r["date"])
    a = sorted(first.drop("orders_invalid").collect(), key=key)
    b = sorted(second.drop("orders_invalid").collect(), key=key)
    assert a == b


def _write_inputs(tmp_path, rows, cal) -> str:
    rows.write.parquet(str(tmp_path / "daily_uploads.parquet"))
    cal.write.parquet(str(tmp_path / "calendar_days.parquet"))
    return str(tmp_path)


def test_missing_promo_texts_are_reported_as_written(spark):
    rows = [(1, "A", "2024-01-01", p, "10", str(i)) for i, p in enumerate([None, "", " nan ", "No", "yes"])]
    got = Q.promo_domain_check(uploads(spark, rows)).collect()
    assert {(r["token"], r["rows"]) for r in got} == {(None, 1), ("", 1), ("nan", 1), ("no", 1)}


def test_repeated_calendar_dates_are_listed(spark, workspace, tmp_path):
    cal = calendar(spark, START, 60, repeat=(dt.date(2024, 1, 2),))
    data_dir = _write_inputs(tmp_path, uploads(spark, three_days()), cal)
    sides = {r["side"]: r for r in quality.key_uniqueness(spark, data_dir).collect()}
    assert (sides["calendar"]["repeated_keys"], list(sides["calendar"]["examples"])) == (1, ["2024-01-02"])
    assert (sides["fact"]["rows"], sides["fact"]["repeated_keys"]) == (3, 0)


def test_schema_problems_are_listed_not_raised(spark, workspace, tmp_path):
    data_dir = _write_inputs(tmp_path, uploads(spark, three_days()).limit(0), calendar(spark, START, 60).drop("is_weekend"))
    assert [tuple(r) for r in quality.schema_contract(spark, data_dir).collect()] == [("input", "empty", None)]


def test_cleaning_needs_no_weekend_column(spark, workspace, tmp_path):
    data_dir = _write_inputs(tmp_path, uploads(spark, three_days()), calendar(spark, START, 60).drop("is_weekend"))
    assert quality.schema_contract(spark, data_dir).collect() == []


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_one_shuffle_serves_deduplication_and_the_count_of_rows_per_day(spark, cal):
    rows = [(1, "A", "2024-01-01", "0", "10", "5"), (1, "A", "2024-1-1", "0", "10", "5"), (1, "A", "bad", "0", "10", "5"), (1, "A", "bad", "0", "10", "5.0")]
    strict, lenient = StrictCleaning(uploads(spark, rows), broadcast(cal)), LenientCleaning(uploads(spark, rows))
    assert _shuffles(strict.rows) == 1 and _shuffles(lenient.rows) == 1
    assert sorted((r["day_rows"], r["copies"]) for r in strict.rows.filter("date IS NOT NULL").collect()) == [(2, 1), (2, 1)]
    assert [r["copies"] for r in strict.rows.filter("date IS NULL").collect()] == [2]


def test_cleaning_reports_bring_series_days_together_before_counting(spark, cal):
    raw = uploads(spark, three_days())
    cleaning = StrictCleaning(raw, cal)
    cleaned, kept = cleaning.kept.localCheckpoint(), cleaning.series.filter("reason IS NULL").localCheckpoint()
    for report in (Q.before_after, Q.row_expectations):
        out = report(raw, cleaned, kept)
        assert out._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 2
    got = {r["metric"]: (r["before"], r["after"]) for r in Q.before_after(raw, cleaned, kept).collect()}
    assert got["rows"] == got["distinct_dates"] == (3, 3)
    assert all(r["failed"] == 0 for r in Q.row_expectations(raw, cleaned, kept).collect())
