"""Every job that plain SQL can state is compared with its DuckDB reference statement."""

import pytest

from dailycast.plans import daily as D
from dailycast.plans import forecasting as FC
from dailycast.plans import planning as P
from dailycast.plans import quality as Q
from dailycast.plans import reports as R
from dailycast.operators.checks import DataCheckError
from dailycast.plans.oracles import oracle_queries
from dailycast.streaming import jobs as ST
from tests.compare import assert_same, duck_result

JOBS = {
    "prepare_daily_splits": D.prepare_daily_splits,
    "by_promo": R.by_promo,
    "by_month": R.by_month,
    "by_weekday": R.by_weekday,
    "null_counts": R.null_counts,
    "null_aware_mean": R.null_aware_mean,
    "describe_measure": R.describe_measure,
    "outlier_sensitivity": R.outlier_sensitivity,
    "monthly_extremes": R.monthly_extremes,
    "promo_months_having": R.promo_months_having,
    "group_uplift": R.group_uplift,
    "weighted_mean_check": R.weighted_mean_check,
    "demand_growth": P.demand_growth,
    "target_histogram": R.target_histogram,
    "series_date_gaps": R.series_date_gaps,
    "daily_series": R.daily_series,
    "first_days": R.first_days,
    "calendar_preview": R.calendar_preview,
    "top_days": R.top_days,
    "promo_days": R.promo_days,
    "dataset_profile": R.dataset_profile,
    "group_domain_check": R.group_domain_check,
    "series_summary": R.series_summary,
    "export_summary_reports": R.export_summary_reports,
    "split_sizes": Q.split_sizes,
    "split_order": Q.split_order,
    "split_overlap": Q.split_overlap,
    "temporal_split": Q.temporal_split,
    "dedup_exact": Q.dedup_exact,
    "quarantined_series": Q.quarantined_series,
    "cleaning_stats": Q.cleaning_stats,
    "promo_normalize": Q.promo_normalize,
    "date_parse_check": Q.date_parse_check,
    "numeric_text_check": Q.numeric_text_check,
    "negative_budget_check": Q.negative_budget_check,
    "date_conflicts": Q.date_conflicts,
    "promo_domain_check": Q.promo_domain_check,
    "target_invalid_flag": Q.target_invalid_flag,
    "late_arrival_report": Q.late_arrival_report,
    "calendar_enrich": Q.calendar_enrich,
    "calendar_coverage": Q.calendar_coverage,
    "unmatched_rows": Q.unmatched_rows,
    "join_reconciliation": Q.join_reconciliation,
    "verify_join_integrity": Q.verify_join_integrity,
    "key_uniqueness": Q.key_uniqueness,
    "load_daily_fact": Q.load_daily_fact,
    "load_calendar": Q.load_calendar,
    "control_totals": Q.control_totals,
    "column_type_audit": Q.column_type_audit,
    "before_after": Q.before_after,
    "training_frame": FC.training_frame,
    "median_impute": FC.median_impute,
    "feature_matrix": FC.feature_matrix,
    "baseline_median": FC.baseline_median,
    "baseline_median_by_series": FC.baseline_median_by_series,
    "request_flags": FC.request_flags,
    "stream_daily_uploads": ST.stream_daily_uploads,
    "clean_daily_lenient": Q.clean_daily_lenient,
    "defect_listing": Q.defect_listing,
    "row_expectations": Q.row_expectations,
    "schema_contract": Q.schema_contract,
    "preprocessor_audit": FC.preprocessor_audit,
    "tree_depth3": FC.tree_depth3,
    "tree_depth5": FC.tree_depth5,
    "mae_by_split": FC.mae_by_split,
    "train_and_evaluate_models": FC.train_and_evaluate_models,
    "validation_predictions": FC.validation_predictions,
    "worst_errors": FC.worst_errors,
    "test_predictions": FC.test_predictions,
    "baseline_improvement": FC.baseline_improvement,
    "model_comparison": FC.model_comparison,
    "holdout_degradation": FC.holdout_degradation,
    "mae_by_weekday": FC.mae_by_weekday,
    "mae_by_series": FC.mae_by_series,
    "evaluate_test_set": FC.evaluate_test_set,
}

SCALES = ("sf0.001", "odd")


def test_every_reference_statement_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)


# Jobs that load the fact table must refuse NULLs in these columns instead of loading them.
FACT_NOT_NULL = ("promo", "visits", "revenue_pln", "orders_invalid")
FACT_LOADERS = ("load_daily_fact", "column_type_audit", "control_totals")

# Rows tied on arrival time and file name may differ in data; either may win, so those keys are compared apart.
TIED_ARRIVALS_SQL = """
SELECT shop_id, line_code, date FROM daily_uploads GROUP BY shop_id, line_code, date, received_at, source_file
HAVING COUNT(DISTINCT (promo, planned_ad_spend_pln, orders, visits, revenue_pln)) > 1
"""


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dirs, workspace, name, scale):
    data_dir = data_dirs[scale]
    sql = oracle_queries()[name]
    if name in FACT_LOADERS:
        daily = duck_result(data_dir, oracle_queries()["prepare_daily_splits"])
        if daily[list(FACT_NOT_NULL)].isna().any().any():
            with pytest.raises(DataCheckError):
                JOBS[name](spark, data_dir).toPandas()
            return
    got = JOBS[name](spark, data_dir).toPandas()
    want = duck_result(data_dir, sql)
    if name == "stream_daily_uploads":
        tied = duck_result(data_dir, TIED_ARRIVALS_SQL)
        tied_keys = {(r.shop_id, r.line_code, r.date) for r in tied.itertuples()}
        raw_key = lambda df: [(a, b, str(c)[:10]) for a, b, c in zip(df.shop_id, df.line_code, df.date)]
        tied_text = {(a, b, c) for a, b, c in tied_keys}
        got = got[[k not in tied_text for k in raw_key(got)]]
        want = want[[k not in tied_text for k in raw_key(want)]]
    assert_same(got, want)
