"""Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

Each entry is a complete statement over the input tables, registered as views
under their own names. Statements that need the checked daily table start
from the CTE chain in ``daily_table.sql`` (ending in ``daily``; its
intermediate CTEs ``dedup``, ``parsed``, ``flagged`` and ``series_rules`` are
reused by the raw-data checks). The model jobs use exact trees grown in SQL,
one block of CTEs per level. Approximate sketches have no entry; they are
tested against their error bounds instead.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


@lru_cache(maxsize=1)
def daily_prefix() -> str:
    """The WITH clause defining the checked daily table."""
    return (Path(__file__).with_name("daily_table.sql")).read_text()


def with_daily(tail: str) -> str:
    """A statement that appends ``tail`` (more CTEs and a SELECT) to the daily-table CTEs."""
    return daily_prefix().rstrip() + "\n" + tail


WEEKDAY_CASE = ("CASE {c} WHEN 0 THEN 'Monday' WHEN 1 THEN 'Tuesday' WHEN 2 THEN 'Wednesday' "
                "WHEN 3 THEN 'Thursday' WHEN 4 THEN 'Friday' WHEN 5 THEN 'Saturday' WHEN 6 THEN 'Sunday' END")

MEASURES = ("COUNT(*) AS total_days, COUNT(orders) AS valid_orders_days, SUM(orders) AS sum_orders, "
            "AVG(orders) AS avg_orders")

PREPARE_DAILY_SPLITS_SQL = with_daily("SELECT * FROM daily")

BY_PROMO_SQL = with_daily(f"SELECT shop_id, line_code, promo, {MEASURES} FROM daily GROUP BY shop_id, line_code, promo")

BY_MONTH_SQL = with_daily(
    f"SELECT shop_id, line_code, strftime(date, '%Y-%m') AS month, {MEASURES} FROM daily "
    "GROUP BY shop_id, line_code, strftime(date, '%Y-%m')")

BY_WEEKDAY_SQL = with_daily(
    f"SELECT shop_id, line_code, day_of_week, {WEEKDAY_CASE.format(c='day_of_week')} AS day_name, {MEASURES} "
    "FROM daily GROUP BY shop_id, line_code, day_of_week")

NULL_COUNTS_SQL = with_daily(
    "SELECT shop_id, line_code, COUNT(*) AS total_rows, COUNT(orders) AS known_orders_count, "
    "COUNT(*) - COUNT(orders) AS missing_orders_count FROM daily GROUP BY shop_id, line_code")

NULL_AWARE_MEAN_SQL = with_daily(" UNION ALL ".join(
    f"SELECT shop_id, line_code, '{c}' AS \"column\", COUNT(*) AS rows, COUNT({c}) AS non_null, "
    f"AVG({c}) AS mean FROM daily GROUP BY shop_id, line_code"
    for c in ("planned_ad_spend_pln", "orders", "visits", "revenue_pln")))

DESCRIBE_MEASURE_SQL = with_daily(
    "SELECT shop_id, line_code, COUNT(orders) AS count, SUM(orders) AS sum, AVG(orders) AS mean, "
    "median(orders) AS median FROM daily GROUP BY shop_id, line_code")

OUTLIER_SENSITIVITY_SQL = with_daily("""
, mx AS (SELECT shop_id, line_code, MAX(orders) AS m FROM daily GROUP BY shop_id, line_code),
  agg AS (
    SELECT d.shop_id, d.line_code,
           MIN(orders) AS min_w, MAX(orders) AS max_w, AVG(orders) AS mean_w, median(orders) AS median_w,
           MIN(orders) FILTER (WHERE orders <> m) AS min_o, MAX(orders) FILTER (WHERE orders <> m) AS max_o,
           AVG(orders) FILTER (WHERE orders <> m) AS mean_o, median(orders) FILTER (WHERE orders <> m) AS median_o
    FROM daily d JOIN mx USING (shop_id, line_code) GROUP BY d.shop_id, d.line_code)
SELECT shop_id, line_code, 'min' AS measure, min_w AS with_value, min_o AS without_value FROM agg
UNION ALL SELECT shop_id, line_code, 'max', max_w, max_o FROM agg
UNION ALL SELECT shop_id, line_code, 'mean', mean_w, mean_o FROM agg
UNION ALL SELECT shop_id, line_code, 'median', median_w, median_o FROM agg
""")

MONTHLY_EXTREMES_SQL = with_daily("""
, m AS (SELECT *, strftime(date, '%Y-%m') AS month FROM daily),
  g AS (
    SELECT shop_id, line_code, month AS grp, orders, date FROM m
    UNION ALL SELECT shop_id, line_code, 'total', orders, date FROM m),
  w AS (SELECT *, MIN(orders) OVER (PARTITION BY shop_id, line_code, grp) AS mn,
               MAX(orders) OVER (PARTITION BY shop_id, line_code, grp) AS mxv FROM g)
SELECT shop_id, line_code, grp AS month, COUNT(*) AS total_days, COUNT(orders) AS valid_orders_days,
       SUM(orders) AS sum_orders, AVG(orders) AS avg_orders, COUNT(*) - COUNT(orders) AS missing_days,
       MIN(orders) AS min_orders, MIN(date) FILTER (WHERE orders = mn) AS min_date,
       MAX(orders) AS max_orders, MIN(date) FILTER (WHERE orders = mxv) AS max_date
FROM w GROUP BY shop_id, line_code, grp
""")

PROMO_MONTHS_HAVING_SQL = with_daily(
    "SELECT shop_id, line_code, strftime(date, '%Y-%m') AS month, COUNT(*) AS promo_days, AVG(orders) AS avg_orders "
    "FROM daily WHERE promo = 1 AND orders IS NOT NULL GROUP BY shop_id, line_code, strftime(date, '%Y-%m') "
    "HAVING COUNT(*) >= 5")

GROUP_UPLIFT_SQL = with_daily("""
, g AS (
    SELECT shop_id, line_code,
           AVG(orders) FILTER (WHERE promo = 1) AS pa, AVG(orders) FILTER (WHERE promo = 0) AS pb,
           AVG(orders) FILTER (WHERE day_of_week = 5) AS sa, AVG(orders) FILTER (WHERE day_of_week = 0) AS sb
    FROM daily GROUP BY shop_id, line_code),
  l AS (SELECT shop_id, line_code, 'promo' AS comparison, pa AS mean_a, pb AS mean_b FROM g
        UNION ALL SELECT shop_id, line_code, 'saturday_vs_monday', sa, sb FROM g)
SELECT shop_id, line_code, comparison, mean_a, mean_b, mean_a - mean_b AS difference,
       CASE WHEN mean_b <> 0 THEN mean_a / mean_b END AS ratio,
       CASE WHEN mean_b <> 0 THEN 100 * (mean_a - mean_b) / mean_b END AS pct_uplift
FROM l
""")

WEIGHTED_MEAN_CHECK_SQL = with_daily("""
, wd AS (SELECT shop_id, line_code, day_of_week, SUM(orders) AS s, COUNT(orders) AS n, AVG(orders) AS a
         FROM daily GROUP BY shop_id, line_code, day_of_week),
  r AS (SELECT shop_id, line_code, SUM(s) AS group_sum, SUM(n) AS group_count, AVG(a) AS mean_of_means
        FROM wd GROUP BY shop_id, line_code),
  d AS (SELECT shop_id, line_code, SUM(orders) AS total_sum, AVG(orders) AS direct_mean
        FROM daily GROUP BY shop_id, line_code)
SELECT shop_id, line_code, group_sum, total_sum,
       CASE WHEN group_sum IS NULL AND total_sum IS NULL THEN TRUE
            ELSE coalesce(abs(group_sum - total_sum) <= 1e-9 * abs(total_sum), FALSE) END AS sums_match,
       CASE WHEN group_count <> 0 THEN group_sum / group_count END AS weighted_mean,
       mean_of_means, direct_mean
FROM r JOIN d USING (shop_id, line_code)
""")

DEMAND_GROWTH_SQL = with_daily("""
, pairs AS (
    SELECT strftime(d.date, '%Y-%m') AS month, d.shop_id, s.country_code, s.category, d.orders, b.orders AS before
    FROM daily d JOIN daily b ON b.shop_id = d.shop_id AND b.line_code = d.line_code AND b.date + 364 = d.date
    LEFT JOIN shops s ON s.shop_id = d.shop_id
    WHERE d.orders IS NOT NULL AND b.orders IS NOT NULL),
  named AS (
    SELECT month, 'all' AS level, CAST(NULL AS VARCHAR) AS name, orders, before FROM pairs
    UNION ALL SELECT month, 'country', country_code, orders, before FROM pairs
    UNION ALL SELECT month, 'category', category, orders, before FROM pairs
    UNION ALL SELECT month, 'shop', CAST(shop_id AS VARCHAR), orders, before FROM pairs)
SELECT month, level, name, COUNT(*) AS compared_days, CAST(SUM(orders) AS DOUBLE) AS orders,
       CAST(SUM(before) AS DOUBLE) AS orders_year_before,
       CASE WHEN SUM(before) <> 0 THEN 100.0 * (SUM(orders) - SUM(before)) / SUM(before) END AS growth_pct
FROM named GROUP BY month, level, name""")

TARGET_HISTOGRAM_SQL = with_daily("""
, b AS (SELECT CASE WHEN orders >= 30 AND orders < 140 THEN CAST(floor((orders - 30) / 10) AS INTEGER) + 1
                    WHEN orders = 140 THEN 11 END AS bin FROM daily WHERE orders IS NOT NULL),
  c AS (SELECT bin, COUNT(*) AS n FROM b WHERE bin IS NOT NULL GROUP BY bin),
  bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 12)),
  f AS (SELECT bins.bin, coalesce(c.n, 0) AS rows FROM bins LEFT JOIN c USING (bin)),
  t AS (SELECT SUM(rows) AS total, MAX(rows) AS top FROM f)
SELECT bin, CAST(20 + 10 * bin AS DOUBLE) AS bin_low, CAST(30 + 10 * bin AS DOUBLE) AS bin_high, rows,
       CASE WHEN total > 0 THEN rows / total END AS share,
       total > 0 AND bin = (SELECT MIN(bin) FROM f WHERE rows = (SELECT top FROM t)) AS is_modal
FROM f, t
""")

SERIES_DATE_GAPS_SQL = with_daily("""
, g AS (SELECT *, coalesce(date_diff('day', lag(date) OVER (PARTITION BY shop_id, line_code ORDER BY date), date) - 1, 0)
                  AS gap FROM daily)
SELECT shop_id, line_code, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS present_days,
       date_diff('day', MIN(date), MAX(date)) + 1 - COUNT(*) AS missing_days, MAX(gap) AS longest_gap,
       COUNT(*) - COUNT(orders) AS null_target_days
FROM g GROUP BY shop_id, line_code
""")

DAILY_SERIES_SQL = with_daily(
    "SELECT shop_id, line_code, date, row_number() OVER (PARTITION BY shop_id, line_code ORDER BY date) AS position, "
    "orders, planned_ad_spend_pln, promo FROM daily")

FIRST_DAYS_SQL = with_daily("""
, r AS (SELECT *, row_number() OVER (PARTITION BY shop_id, line_code ORDER BY date) AS rank FROM daily)
SELECT shop_id, line_code, rank, date, promo, orders FROM r WHERE rank <= 10
""")

CALENDAR_PREVIEW_SQL = with_daily("""
, r AS (SELECT *, row_number() OVER (PARTITION BY shop_id, line_code ORDER BY date) AS rank FROM daily)
SELECT r.shop_id, r.line_code, r.rank, r.date, r.promo, r.orders, c.cal_dow AS day_of_week,
       c.cal_weekend AS is_weekend
FROM r LEFT JOIN cal c ON r.date = c.cal_date WHERE r.rank <= 10
""")

TOP_DAYS_SQL = with_daily("""
, r AS (SELECT *, row_number() OVER (PARTITION BY shop_id, line_code ORDER BY orders DESC, date) AS rank
        FROM daily WHERE orders IS NOT NULL)
SELECT shop_id, line_code, rank, date, orders FROM r WHERE rank <= 5
""")

PROMO_DAYS_SQL = with_daily("SELECT shop_id, line_code, date, promo FROM daily WHERE promo = 1")

DATASET_PROFILE_SQL = with_daily("""
SELECT split, COUNT(*) AS rows, COUNT(DISTINCT (shop_id, line_code)) AS series, MIN(date) AS first_date,
       MAX(date) AS last_date, COUNT(orders) AS valid_targets, COUNT(*) - COUNT(orders) AS missing_targets,
       COUNT(*) FILTER (WHERE orders_invalid = 1) AS invalid_targets, SUM(orders) AS target_sum,
       COUNT(*) - COUNT(planned_ad_spend_pln) AS missing_budgets,
       list_sort(list(DISTINCT promo)) AS promo_values, list_sort(list(DISTINCT day_of_week)) AS weekday_values
FROM daily GROUP BY split
""")

GROUP_DOMAIN_CHECK_SQL = with_daily("""
, g AS (SELECT shop_id, line_code, list_sort(list(DISTINCT promo)) AS groups FROM daily GROUP BY shop_id, line_code)
SELECT shop_id, line_code, groups,
       list_filter([0, 1], lambda x: NOT list_contains(groups, x)) AS missing_groups,
       list_filter(groups, lambda x: x NOT IN (0, 1)) AS unexpected_groups,
       len(list_filter([0, 1], lambda x: NOT list_contains(groups, x))) = 0
         AND len(list_filter(groups, lambda x: x NOT IN (0, 1))) = 0 AS passed
FROM g
""")

SERIES_SUMMARY_SQL = with_daily("""
, ss AS (SELECT shop_id, line_code, COUNT(*) AS total_days, COUNT(orders) AS valid_orders_days,
               SUM(orders) AS sum_orders, AVG(orders) AS avg_orders, MIN(date) AS first_date, MAX(date) AS last_date
        FROM daily GROUP BY shop_id, line_code)
SELECT ss.shop_id, ss.line_code, regexp_replace(p.shop_name, '^\\s+|\\s+$', '', 'g') AS shop_name, p.country_code,
       p.category, total_days, valid_orders_days, sum_orders, avg_orders, first_date, last_date
FROM ss LEFT JOIN shops p ON ss.shop_id = p.shop_id
""")

SPLIT_SIZES_SQL = with_daily("""
, n AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) v(split)),
  a AS (SELECT split, COUNT(*) AS rows, COUNT(orders) AS labelled_rows, COUNT(DISTINCT (shop_id, line_code)) AS series
        FROM daily GROUP BY split)
SELECT n.split, coalesce(rows, 0) AS rows, coalesce(labelled_rows, 0) AS labelled_rows, coalesce(series, 0) AS series,
       coalesce(labelled_rows, 0) = coalesce(rows, 0) AS complete
FROM n LEFT JOIN a USING (split)
""")

SPLIT_ORDER_SQL = with_daily("""
, r AS (SELECT split, MIN(date) AS f, MAX(date) AS l FROM daily GROUP BY split),
  p AS (SELECT * FROM (VALUES ('train', 'validation'), ('validation', 'test')) v(prev_split, next_split))
SELECT p.prev_split, p.next_split, a.l AS prev_last_date, b.f AS next_first_date, b.f > a.l AS ordered
FROM p LEFT JOIN r a ON a.split = p.prev_split LEFT JOIN r b ON b.split = p.next_split
""")

SPLIT_OVERLAP_SQL = with_daily("""
, p AS (SELECT * FROM (VALUES ('train', 'validation'), ('train', 'test'), ('validation', 'test')) v(split_a, split_b)),
  ds AS (SELECT DISTINCT date, split FROM daily),
  ks AS (SELECT DISTINCT shop_id, line_code, date, split FROM daily)
SELECT p.split_a, p.split_b,
       (SELECT COUNT(*) FROM ds x JOIN ds y ON x.date = y.date WHERE x.split = p.split_a AND y.split = p.split_b)
         AS shared_dates,
       (SELECT COUNT(*) FROM ks x JOIN ks y ON x.shop_id = y.shop_id AND x.line_code = y.line_code AND x.date = y.date
         WHERE x.split = p.split_a AND y.split = p.split_b) AS shared_keys
FROM p
""")

TEMPORAL_SPLIT_SQL = with_daily(
    "SELECT shop_id, line_code, split, COUNT(*) AS rows, COUNT(orders) AS labelled_rows, MIN(date) AS first_date, "
    "MAX(date) AS last_date FROM daily GROUP BY shop_id, line_code, split")

DEDUP_EXACT_SQL = with_daily(
    "SELECT shop_id, line_code, CAST(SUM(copies) AS BIGINT) AS raw_rows, COUNT(*) AS kept_rows, "
    "CAST(SUM(copies) - COUNT(*) AS BIGINT) AS duplicates_removed FROM dedup GROUP BY shop_id, line_code")

QUARANTINED_SERIES_SQL = with_daily("""
, r AS (SELECT *, CASE WHEN n_promo_domain > 0 THEN 'promo_domain' WHEN n_date_format > 0 THEN 'date_format'
                       WHEN n_date_conflict > 0 THEN 'date_conflict' WHEN n_budget_text > 0 THEN 'budget_text'
                       WHEN n_budget_negative > 0 THEN 'budget_negative' WHEN n_orders_text > 0 THEN 'orders_text'
                       WHEN n_calendar_coverage > 0 THEN 'calendar_coverage' END AS reason FROM series_rules)
SELECT shop_id, line_code, reason, raw_rows,
       CASE reason WHEN 'promo_domain' THEN n_promo_domain WHEN 'date_format' THEN n_date_format
                   WHEN 'date_conflict' THEN n_date_conflict WHEN 'budget_text' THEN n_budget_text
                   WHEN 'budget_negative' THEN n_budget_negative WHEN 'orders_text' THEN n_orders_text
                   ELSE n_calendar_coverage END AS bad_rows
FROM r WHERE reason IS NOT NULL
""")

CLEANING_STATS_SQL = with_daily("""
, c AS (
    SELECT f.shop_id, f.line_code, COUNT(*) AS cleaned_rows,
           COUNT(*) FILTER (WHERE ptok = 'yes') AS yes_promo,
           COUNT(*) FILTER (WHERE o_num < 0) AS negative_orders,
           COUNT(*) FILTER (WHERE o_num <> floor(o_num)) AS fractional_orders,
           COUNT(*) FILTER (WHERE o_num < 0 OR o_num <> floor(o_num)) AS orders_invalid,
           COUNT(*) FILTER (WHERE b_num IS NULL) AS missing_budget,
           COUNT(*) FILTER (WHERE o_num IS NULL OR o_num < 0 OR o_num <> floor(o_num)) AS missing_orders
    FROM flagged f JOIN kept_series k ON f.shop_id = k.shop_id AND f.line_code = k.line_code
    GROUP BY f.shop_id, f.line_code)
SELECT c.shop_id, c.line_code, r.raw_rows, c.cleaned_rows, CAST(r.raw_rows - c.cleaned_rows AS BIGINT) AS duplicates_removed,
       yes_promo, negative_orders, fractional_orders, orders_invalid, missing_budget, missing_orders
FROM c JOIN series_rules r ON c.shop_id = r.shop_id AND c.line_code = r.line_code
""")

PROMO_NORMALIZE_SQL = """
SELECT promo AS token, lower(regexp_replace(promo, '^\\s+|\\s+$', '', 'g')) AS normalized,
       CASE WHEN lower(regexp_replace(promo, '^\\s+|\\s+$', '', 'g')) IN ('1', 'yes') THEN 1
            WHEN lower(regexp_replace(promo, '^\\s+|\\s+$', '', 'g')) = '0' THEN 0 END AS value,
       COUNT(*) AS rows
FROM daily_uploads GROUP BY promo
"""

DATE_PARSE_CHECK_SQL = with_daily("""
, raw_days AS (
    SELECT shop_id, line_code, date AS raw_date,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(split_part(date, '-', 1) AS INTEGER) END AS yy,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(split_part(date, '-', 2) AS INTEGER) END AS mm,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(split_part(date, '-', 3) AS INTEGER) END AS dd
    FROM daily_uploads)
SELECT shop_id, line_code, raw_date, COUNT(*) AS rows FROM raw_days
WHERE NOT coalesce(yy >= 1 AND mm BETWEEN 1 AND 12 AND dd >= 1
                   AND dd <= day(last_day(make_date(yy, least(greatest(mm, 1), 12), 1))), FALSE)
GROUP BY shop_id, line_code, raw_date
""")

NUMERIC_TEXT_CHECK_SQL = f"""
WITH v AS (
    SELECT shop_id, line_code, 'planned_ad_spend_pln' AS "column", planned_ad_spend_pln AS value FROM daily_uploads
    UNION ALL SELECT shop_id, line_code, 'orders', orders FROM daily_uploads),
  s AS (SELECT *, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS t FROM v)
SELECT shop_id, line_code, "column", value, COUNT(*) AS rows FROM s
WHERE value IS NOT NULL AND lower(t) NOT IN ('', 'nan') AND NOT regexp_full_match(t, '{NUMBER_RE}')
GROUP BY shop_id, line_code, "column", value
"""

NEGATIVE_BUDGET_CHECK_SQL = f"""
WITH s AS (SELECT shop_id, line_code, regexp_replace(planned_ad_spend_pln, '^\\s+|\\s+$', '', 'g') AS t
           FROM daily_uploads),
  n AS (SELECT shop_id, line_code, CAST(t AS DOUBLE) + 0.0 AS budget FROM s
        WHERE t IS NOT NULL AND lower(t) NOT IN ('', 'nan') AND regexp_full_match(t, '{NUMBER_RE}'))
SELECT shop_id, line_code, budget, COUNT(*) AS rows FROM n WHERE budget < 0 GROUP BY shop_id, line_code, budget
"""

DATE_CONFLICTS_SQL = with_daily("""
SELECT shop_id, line_code, day AS date, COUNT(*) AS rows, COUNT(*) - 1 AS surplus_rows
FROM parsed WHERE day IS NOT NULL GROUP BY shop_id, line_code, day HAVING COUNT(*) > 1
""")

PROMO_DOMAIN_CHECK_SQL = with_daily("""
SELECT shop_id, line_code, promo_text AS token, COUNT(*) AS rows FROM parsed WHERE promo_v IS NULL
GROUP BY shop_id, line_code, promo_text
""")

TARGET_INVALID_FLAG_SQL = with_daily("""
SELECT DISTINCT shop_id, line_code, day AS date, o_num AS raw_orders, o_num < 0 AS is_negative,
       o_num <> floor(o_num) AS is_fractional, CAST(NULL AS DOUBLE) AS orders, 1 AS orders_invalid
FROM parsed WHERE day IS NOT NULL AND o_num IS NOT NULL AND (o_num < 0 OR o_num <> floor(o_num))
""")

LATE_ARRIVAL_REPORT_SQL = with_daily("""
, r AS (
    SELECT u.shop_id, p.day, date_diff('day', p.day, CAST(u.received_at AS DATE)) AS lag_days
    FROM daily_uploads u
    JOIN (SELECT DISTINCT dk, day FROM parsed WHERE day IS NOT NULL) p ON u.date = p.dk)
SELECT shop_id, strftime(day, '%Y-%m') AS month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag_days > 2) AS late_rows,
       MAX(lag_days) AS max_lag_days, COUNT(*) FILTER (WHERE lag_days > 2) / COUNT(*) AS late_share
FROM r GROUP BY shop_id, strftime(day, '%Y-%m')
""")

PRE_JOIN_CTES = """
, pj_series AS (
    SELECT shop_id, line_code FROM series_rules
    WHERE n_promo_domain = 0 AND n_date_format = 0 AND n_date_conflict = 0 AND n_budget_text = 0
      AND n_budget_negative = 0 AND n_orders_text = 0),
  pre_join AS (
    SELECT f.shop_id, f.line_code, f.day AS date, f.promo_v AS promo,
           CASE WHEN f.o_num < 0 OR f.o_num <> floor(f.o_num) THEN NULL ELSE f.o_num END AS orders
    FROM flagged f JOIN pj_series k ON f.shop_id = k.shop_id AND f.line_code = k.line_code)
"""

CALENDAR_ENRICH_SQL = with_daily(PRE_JOIN_CTES + """
SELECT p.shop_id, p.line_code, p.date, c.cal_dow AS day_of_week FROM pre_join p LEFT JOIN cal c ON p.date = c.cal_date
""")

CALENDAR_COVERAGE_SQL = with_daily(PRE_JOIN_CTES + """
SELECT shop_id, line_code, date, COUNT(*) AS rows FROM pre_join p
WHERE NOT EXISTS (SELECT 1 FROM cal c WHERE c.cal_date = p.date) GROUP BY shop_id, line_code, date
""")

UNMATCHED_ROWS_SQL = with_daily(PRE_JOIN_CTES + """
SELECT p.shop_id, p.line_code, p.date, p.promo, p.orders FROM pre_join p LEFT JOIN cal c ON p.date = c.cal_date
WHERE c.cal_dow IS NULL
""")

JOIN_RECONCILIATION_SQL = with_daily(PRE_JOIN_CTES + """
, b AS (SELECT shop_id, line_code, COUNT(*) AS rows_before, SUM(orders) AS sum_before FROM pre_join
        GROUP BY shop_id, line_code),
  a AS (SELECT p.shop_id, p.line_code, COUNT(*) AS rows_after, SUM(p.orders) AS sum_after
        FROM pre_join p LEFT JOIN cal c ON p.date = c.cal_date GROUP BY p.shop_id, p.line_code)
SELECT shop_id, line_code, rows_before, rows_after, sum_before, sum_after, rows_after - rows_before AS row_difference,
       CASE WHEN sum_before IS NULL AND sum_after IS NULL THEN 0.0 ELSE sum_after - sum_before END AS sum_difference,
       rows_after = rows_before
         AND abs(CASE WHEN sum_before IS NULL AND sum_after IS NULL THEN 0.0 ELSE sum_after - sum_before END) <= 1e-5
         AS passed
FROM b JOIN a USING (shop_id, line_code)
""")

VERIFY_JOIN_INTEGRITY_SQL = with_daily(PRE_JOIN_CTES + """
, f AS (SELECT COUNT(*) AS rows, COUNT(DISTINCT (shop_id, line_code, date)) AS keys, SUM(orders) AS s FROM pre_join),
  k AS (SELECT COUNT(*) AS rows, COUNT(DISTINCT cal_date) AS keys FROM cal),
  unc AS (SELECT COUNT(*) AS n FROM pre_join p WHERE NOT EXISTS (SELECT 1 FROM cal c WHERE c.cal_date = p.date)),
  j AS (SELECT COUNT(*) AS rows, SUM(p.orders) AS s FROM pre_join p LEFT JOIN cal c ON p.date = c.cal_date),
  l AS (
    SELECT 'fact_key_unique' AS "check", CAST(f.rows AS DOUBLE) AS value_before, CAST(f.keys AS DOUBLE) AS value_after FROM f
    UNION ALL SELECT 'calendar_key_unique', k.rows, k.keys FROM k
    UNION ALL SELECT 'coverage', unc.n, 0.0 FROM unc
    UNION ALL SELECT 'row_count', f.rows, j.rows FROM f, j
    UNION ALL SELECT 'orders_sum', f.s, j.s FROM f, j)
SELECT "check", value_before, value_after, value_after - value_before AS difference,
       CASE WHEN "check" = 'orders_sum'
            THEN (value_before IS NULL AND value_after IS NULL) OR coalesce(abs(value_after - value_before) <= 1e-5, FALSE)
            ELSE coalesce(value_after = value_before, FALSE) END AS passed
FROM l
""")

KEY_UNIQUENESS_SQL = with_daily(PRE_JOIN_CTES + """
, fk AS (SELECT CAST(shop_id AS VARCHAR) || '|' || line_code || '|' || strftime(date, '%Y-%m-%d') AS key, COUNT(*) AS n
         FROM pre_join GROUP BY ALL),
  ck AS (SELECT strftime(cal_date, '%Y-%m-%d') AS key, COUNT(*) AS n FROM cal GROUP BY ALL)
SELECT 'fact' AS side, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_keys, COUNT(*) FILTER (WHERE n > 1) AS repeated_keys,
       coalesce(list_slice(list_sort(list(key) FILTER (WHERE n > 1)), 1, 5), []) AS examples FROM fk
UNION ALL
SELECT 'calendar', CAST(SUM(n) AS BIGINT), COUNT(*), COUNT(*) FILTER (WHERE n > 1),
       coalesce(list_slice(list_sort(list(key) FILTER (WHERE n > 1)), 1, 5), []) FROM ck
""")

LOAD_DAILY_FACT_SQL = with_daily(
    "SELECT shop_id, line_code, date, promo, planned_ad_spend_pln, orders, visits, revenue_pln, orders_invalid "
    "FROM daily")

LOAD_CALENDAR_SQL = with_daily("SELECT cal_date AS date, cal_dow AS day_of_week, cal_weekend AS is_weekend FROM cal")

CONTROL_TOTALS_SQL = with_daily("""
, a AS (SELECT shop_id, line_code, COUNT(orders) AS n, SUM(orders) AS s FROM daily GROUP BY shop_id, line_code)
SELECT shop_id, line_code, n AS count_clean, n AS count_fact, s AS sum_clean, s AS sum_fact, TRUE AS count_match,
       TRUE AS sum_match
FROM a
""")

COLUMN_TYPE_AUDIT_SQL = with_daily("""
SELECT * FROM (VALUES
    ('shop_id', 'bigint', (SELECT COUNT(*) - COUNT(shop_id) FROM daily), 0),
    ('line_code', 'string', (SELECT COUNT(*) - COUNT(line_code) FROM daily),
        (SELECT COUNT(*) FILTER (WHERE line_code = 'NULL') FROM daily)),
    ('date', 'date', (SELECT COUNT(*) - COUNT(date) FROM daily), 0),
    ('promo', 'int', (SELECT COUNT(*) - COUNT(promo) FROM daily), 0),
    ('planned_ad_spend_pln', 'double', (SELECT COUNT(*) - COUNT(planned_ad_spend_pln) FROM daily), 0),
    ('orders', 'double', (SELECT COUNT(*) - COUNT(orders) FROM daily), 0),
    ('visits', 'bigint', (SELECT COUNT(*) - COUNT(visits) FROM daily), 0),
    ('revenue_pln', 'double', (SELECT COUNT(*) - COUNT(revenue_pln) FROM daily), 0),
    ('orders_invalid', 'int', (SELECT COUNT(*) - COUNT(orders_invalid) FROM daily), 0)
) v("column", data_type, null_count, null_text_count)
""")

TRAINING_FRAME_SQL = with_daily(
    "SELECT shop_id, line_code, date, day_of_week, promo, planned_ad_spend_pln, orders FROM daily "
    "WHERE split = 'train' AND orders IS NOT NULL")

MEDIAN_IMPUTE_SQL = with_daily("""
, m AS (SELECT median(planned_ad_spend_pln) AS med FROM daily WHERE split = 'train' AND orders IS NOT NULL)
SELECT shop_id, line_code, date, split, coalesce(planned_ad_spend_pln, m.med) AS budget_imputed,
       planned_ad_spend_pln IS NULL AS imputed
FROM daily, m
""")

FEATURE_MATRIX_SQL = with_daily("""
, m AS (SELECT median(planned_ad_spend_pln) AS med FROM daily WHERE split = 'train' AND orders IS NOT NULL),
  seen AS (SELECT list(DISTINCT day_of_week) AS days FROM daily WHERE split = 'train' AND orders IS NOT NULL)
SELECT shop_id, line_code, date, coalesce(planned_ad_spend_pln, m.med) AS budget_imputed,
""" + ",\n".join(
    f"       CASE WHEN day_of_week = {d} AND list_contains(seen.days, {d}) THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS dow_{d}"
    for d in range(7)) + """,
       CAST(promo AS DOUBLE) AS promo
FROM daily, m, seen
""")

BASELINE_MEDIAN_SQL = with_daily("""
, m AS (SELECT median(orders) AS med FROM daily WHERE split = 'train' AND orders IS NOT NULL)
SELECT shop_id, line_code, date, split, m.med AS forecast FROM daily, m
""")

BASELINE_MEDIAN_BY_SERIES_SQL = with_daily("""
, m AS (SELECT shop_id, line_code, median(orders) AS med FROM daily WHERE split = 'train' AND orders IS NOT NULL
        GROUP BY shop_id, line_code)
SELECT d.shop_id, d.line_code, d.date, d.split, m.med AS forecast
FROM daily d LEFT JOIN m ON d.shop_id = m.shop_id AND d.line_code = m.line_code
""")

EXPORT_SUMMARY_REPORTS_SQL = with_daily(f"""
SELECT 'by_promo' AS report, CAST(promo AS VARCHAR) AS grupa, COUNT(*) AS total_days, COUNT(orders) AS valid_orders_days,
       SUM(orders) AS sum_orders, round(AVG(orders), 2) AS avg_orders FROM daily GROUP BY promo
UNION ALL
SELECT 'by_month', strftime(date, '%Y-%m'), COUNT(*), COUNT(orders), SUM(orders), round(AVG(orders), 2)
FROM daily GROUP BY strftime(date, '%Y-%m')
UNION ALL
SELECT 'by_weekday', {WEEKDAY_CASE.format(c='day_of_week')}, COUNT(*), COUNT(orders), SUM(orders), round(AVG(orders), 2)
FROM daily GROUP BY day_of_week
""")

REQUEST_FLAGS_SQL = with_daily(f"""
, mx AS (SELECT MAX(planned_ad_spend_pln) AS top FROM daily WHERE split = 'train' AND orders IS NOT NULL),
  r AS (SELECT request_id, planned_ad_spend_pln AS raw,
               regexp_replace(planned_ad_spend_pln, '^\\s+|\\s+$', '', 'g') AS t FROM forecast_requests),
  p AS (SELECT request_id, raw, t, raw IS NULL OR lower(t) IN ('', 'nan') AS missing,
               CASE WHEN raw IS NOT NULL AND lower(t) NOT IN ('', 'nan') AND regexp_full_match(t, '{NUMBER_RE}')
                    THEN CAST(t AS DOUBLE) END AS budget FROM r)
SELECT request_id, budget, coalesce(budget < 0, FALSE) AS rejected, coalesce(budget > mx.top, FALSE) AS extrapolated,
       missing AS imputed, NOT missing AND budget IS NULL AS unparsable
FROM p, mx
""")

BEFORE_AFTER_SQL = with_daily(f"""
, kept_raw AS (SELECT u.* FROM daily_uploads u JOIN kept_series k ON u.shop_id = k.shop_id AND u.line_code = k.line_code),
  kr AS (SELECT *, regexp_replace(orders, '^\\s+|\\s+$', '', 'g') AS ot,
                regexp_replace(planned_ad_spend_pln, '^\\s+|\\s+$', '', 'g') AS bt,
                lower(regexp_replace(promo, '^\\s+|\\s+$', '', 'g')) AS pt FROM kept_raw),
  kn AS (SELECT *, CASE WHEN orders IS NOT NULL AND lower(ot) NOT IN ('', 'nan') AND regexp_full_match(ot, '{NUMBER_RE}')
                        THEN CAST(ot AS DOUBLE) END AS o FROM kr),
  b AS (SELECT COUNT(*) AS rows, COUNT(DISTINCT (shop_id, line_code, date)) AS distinct_dates,
               COUNT(*) FILTER (WHERE o >= 0 AND o = floor(o)) AS valid_targets,
               COUNT(*) FILTER (WHERE orders IS NULL OR lower(ot) IN ('', 'nan')) AS missing_targets,
               COUNT(*) FILTER (WHERE o < 0) AS negative_targets,
               COUNT(*) FILTER (WHERE pt = 'yes') AS text_promos,
               COUNT(*) FILTER (WHERE planned_ad_spend_pln IS NULL OR lower(bt) IN ('', 'nan')) AS empty_budgets FROM kn),
  a AS (SELECT COUNT(*) AS rows, COUNT(DISTINCT (shop_id, line_code, date)) AS distinct_dates,
               COUNT(*) FILTER (WHERE orders >= 0 AND orders = floor(orders)) AS valid_targets,
               COUNT(*) - COUNT(orders) AS missing_targets, COUNT(*) FILTER (WHERE orders < 0) AS negative_targets,
               0 AS text_promos, COUNT(*) - COUNT(planned_ad_spend_pln) AS empty_budgets FROM daily)
SELECT 'rows' AS metric, b.rows AS before, a.rows AS after, a.rows - b.rows AS difference FROM a, b
UNION ALL SELECT 'distinct_dates', b.distinct_dates, a.distinct_dates, a.distinct_dates - b.distinct_dates FROM a, b
UNION ALL SELECT 'valid_targets', b.valid_targets, a.valid_targets, a.valid_targets - b.valid_targets FROM a, b
UNION ALL SELECT 'missing_targets', b.missing_targets, a.missing_targets, a.missing_targets - b.missing_targets FROM a, b
UNION ALL SELECT 'negative_targets', b.negative_targets, a.negative_targets, a.negative_targets - b.negative_targets FROM a, b
UNION ALL SELECT 'text_promos', b.text_promos, a.text_promos, a.text_promos - b.text_promos FROM a, b
UNION ALL SELECT 'empty_budgets', b.empty_budgets, a.empty_budgets, a.empty_budgets - b.empty_budgets FROM a, b
""")

LATEST_ARRIVAL_CTES = f"""
WITH r AS (
    SELECT shop_id, line_code, date AS d_raw, promo, planned_ad_spend_pln, orders, visits, revenue_pln, source_file,
           received_at,
           CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST(split_part(date, '-', 1) AS INTEGER) END AS yy,
           CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST(split_part(date, '-', 2) AS INTEGER) END AS mm,
           CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST(split_part(date, '-', 3) AS INTEGER) END AS dd
    FROM daily_uploads),
  v AS (
    SELECT *, CASE WHEN yy >= 1 AND mm BETWEEN 1 AND 12 AND dd >= 1
                    AND dd <= day(last_day(make_date(yy, least(greatest(mm, 1), 12), 1))) THEN make_date(yy, mm, dd) END AS day,
           lower(regexp_replace(promo, '^\\s+|\\s+$', '', 'g')) AS pt,
           regexp_replace(planned_ad_spend_pln, '^\\s+|\\s+$', '', 'g') AS bt,
           regexp_replace(orders, '^\\s+|\\s+$', '', 'g') AS ot,
           regexp_replace(visits, '^\\s+|\\s+$', '', 'g') AS vt,
           regexp_replace(revenue_pln, '^\\s+|\\s+$', '', 'g') AS rt
    FROM r),
  n AS (
    SELECT shop_id, line_code, day AS date, received_at, source_file,
           CASE WHEN pt IN ('1', 'yes') THEN 1 WHEN pt = '0' THEN 0 END AS promo,
           CASE WHEN regexp_full_match(bt, '{NUMBER_RE}') THEN CAST(bt AS DOUBLE) END AS planned_ad_spend_pln,
           CASE WHEN regexp_full_match(ot, '{NUMBER_RE}') THEN CAST(ot AS DOUBLE) END AS o,
           CASE WHEN regexp_full_match(vt, '{NUMBER_RE}') THEN CAST(trunc(CAST(vt AS DOUBLE)) AS BIGINT) END AS visits,
           CASE WHEN regexp_full_match(rt, '{NUMBER_RE}') THEN CAST(rt AS DOUBLE) END AS revenue_pln
    FROM v WHERE day IS NOT NULL),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id, line_code, date ORDER BY received_at DESC, source_file DESC) AS rn,
           COUNT(*) OVER (PARTITION BY shop_id, line_code, date) AS versions
    FROM n)
"""

LATEST_COLUMNS = """shop_id, line_code, date, promo, planned_ad_spend_pln,
       CASE WHEN o < 0 OR o <> floor(o) THEN NULL ELSE o END AS orders, visits, revenue_pln,
       CASE WHEN o < 0 OR o <> floor(o) THEN 1 ELSE 0 END AS orders_invalid, received_at, source_file"""

STREAM_DAILY_UPLOADS_SQL = LATEST_ARRIVAL_CTES + f"SELECT {LATEST_COLUMNS}, versions FROM ranked WHERE rn = 1"

LATEST_ARRIVAL_SQL = LATEST_ARRIVAL_CTES + f"SELECT {LATEST_COLUMNS} FROM ranked WHERE rn = 1"

CLEAN_DAILY_LENIENT_SQL = with_daily("""
, lp AS (
    SELECT *, CASE WHEN ptok = 'yes' THEN 1 WHEN regexp_full_match(ptok, '[+-]?[0-9]+') THEN TRY_CAST(ptok AS INTEGER) END
                AS lenient_promo,
           COUNT(*) OVER (PARTITION BY shop_id, line_code, day) AS n_day
    FROM parsed),
  bad AS (
    SELECT shop_id, line_code FROM lp WHERE lenient_promo IS NULL OR day IS NULL OR n_day > 1
    GROUP BY shop_id, line_code)
SELECT lp.shop_id, lp.line_code, day AS date, lenient_promo AS promo, b_num AS planned_ad_spend_pln,
       CASE WHEN o_num < 0 THEN NULL ELSE o_num END AS orders, CAST(trunc(v_num) AS BIGINT) AS visits,
       r_num AS revenue_pln, CASE WHEN o_num < 0 THEN 1 ELSE 0 END AS orders_invalid
FROM lp ANTI JOIN bad ON lp.shop_id = bad.shop_id AND lp.line_code = bad.line_code
""")

DEFECT_LISTING_SQL = with_daily("""
, f AS (SELECT p.*, c.cal_date IS NOT NULL AS in_cal FROM parsed p LEFT JOIN cal c ON p.day = c.cal_date),
  e AS (
    SELECT shop_id, line_code, 'duplicate' AS kind, 'row' AS "column", copies - 1 AS n FROM f WHERE copies > 1
    UNION ALL SELECT shop_id, line_code, 'promo_yes', 'promo', copies FROM f WHERE ptok = 'yes'
    UNION ALL SELECT shop_id, line_code, 'promo_invalid', 'promo', copies FROM f WHERE promo_v IS NULL
    UNION ALL SELECT shop_id, line_code, 'date_invalid', 'date', copies FROM f WHERE day IS NULL
    UNION ALL SELECT shop_id, line_code, 'date_outside_calendar', 'date', copies FROM f WHERE day IS NOT NULL AND NOT in_cal
    UNION ALL SELECT shop_id, line_code, 'missing', 'planned_ad_spend_pln', copies FROM f WHERE b_num IS NULL AND b_txt IS NULL
    UNION ALL SELECT shop_id, line_code, 'not_numeric', 'planned_ad_spend_pln', copies FROM f WHERE b_txt IS NOT NULL
    UNION ALL SELECT shop_id, line_code, 'negative', 'planned_ad_spend_pln', copies FROM f WHERE b_num < 0
    UNION ALL SELECT shop_id, line_code, 'missing', 'orders', copies FROM f WHERE o_num IS NULL AND o_txt IS NULL
    UNION ALL SELECT shop_id, line_code, 'not_numeric', 'orders', copies FROM f WHERE o_txt IS NOT NULL
    UNION ALL SELECT shop_id, line_code, 'negative', 'orders', copies FROM f WHERE o_num < 0
    UNION ALL SELECT shop_id, line_code, 'fractional', 'orders', copies FROM f WHERE o_num <> floor(o_num))
SELECT shop_id, line_code, kind, "column", CAST(SUM(n) AS BIGINT) AS rows FROM e
GROUP BY shop_id, line_code, kind, "column" HAVING SUM(n) > 0
""")

ROW_EXPECTATIONS_SQL = with_daily("""
, ex AS (
    SELECT f.shop_id, f.line_code, f.day,
           CASE WHEN o_num IS NOT NULL AND NOT (o_num < 0 OR o_num <> floor(o_num)) THEN 'has_value'
                WHEN o_num IS NOT NULL THEN 'null_and_flagged'
                WHEN o_txt IS NULL THEN 'null_not_flagged' END AS expectation,
           o_num
    FROM parsed f JOIN kept_series k ON f.shop_id = k.shop_id AND f.line_code = k.line_code
    WHERE f.day IS NOT NULL),
  once AS (SELECT DISTINCT shop_id, line_code, day, 'occurs_once' AS expectation, CAST(NULL AS DOUBLE) AS o_num FROM ex),
  allx AS (SELECT * FROM ex WHERE expectation IS NOT NULL UNION ALL SELECT * FROM once),
  d AS (SELECT shop_id, line_code, date, COUNT(*) AS n, first(orders) AS orders, first(orders_invalid) AS flag
        FROM daily GROUP BY shop_id, line_code, date)
SELECT expectation, COUNT(*) AS checked,
       COUNT(*) FILTER (WHERE NOT coalesce(n IS NOT NULL AND CASE expectation
           WHEN 'occurs_once' THEN n = 1
           WHEN 'has_value' THEN orders IS NOT DISTINCT FROM o_num AND flag = 0
           WHEN 'null_and_flagged' THEN orders IS NULL AND flag = 1
           ELSE orders IS NULL AND flag = 0 END, FALSE)) AS failed
FROM allx LEFT JOIN d ON allx.shop_id = d.shop_id AND allx.line_code = d.line_code AND allx.day = d.date
GROUP BY expectation
""")

SCHEMA_CONTRACT_SQL = ("SELECT CAST(NULL AS VARCHAR) AS stage, CAST(NULL AS VARCHAR) AS problem, "
                       "CAST(NULL AS VARCHAR) AS \"column\" WHERE FALSE")

PREPROCESSOR_AUDIT_SQL = with_daily("""
, t AS (SELECT * FROM daily WHERE split = 'train' AND orders IS NOT NULL)
SELECT median(planned_ad_spend_pln) AS learned_median, median(planned_ad_spend_pln) AS independent_median,
       TRUE AS medians_match, list_sort(list(DISTINCT day_of_week)) AS categories, COUNT(*) AS n_rows, 9 AS n_features,
       ['planned_ad_spend_pln', 'dow_0', 'dow_1', 'dow_2', 'dow_3', 'dow_4', 'dow_5', 'dow_6', 'promo'] AS feature_names
FROM t
""")


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL, for every job plain SQL can state."""
    return {**_data_oracle_queries(), **model_oracle_queries()}


def _data_oracle_queries() -> dict[str, str]:
    return {
        "prepare_daily_splits": PREPARE_DAILY_SPLITS_SQL,
        "by_promo": BY_PROMO_SQL,
        "by_month": BY_MONTH_SQL,
        "by_weekday": BY_WEEKDAY_SQL,
        "null_counts": NULL_COUNTS_SQL,
        "null_aware_mean": NULL_AWARE_MEAN_SQL,
        "describe_measure": DESCRIBE_MEASURE_SQL,
        "outlier_sensitivity": OUTLIER_SENSITIVITY_SQL,
        "monthly_extremes": MONTHLY_EXTREMES_SQL,
        "promo_months_having": PROMO_MONTHS_HAVING_SQL,
        "group_uplift": GROUP_UPLIFT_SQL,
        "weighted_mean_check": WEIGHTED_MEAN_CHECK_SQL,
        "demand_growth": DEMAND_GROWTH_SQL,
        "target_histogram": TARGET_HISTOGRAM_SQL,
        "series_date_gaps": SERIES_DATE_GAPS_SQL,
        "daily_series": DAILY_SERIES_SQL,
        "first_days": FIRST_DAYS_SQL,
        "calendar_preview": CALENDAR_PREVIEW_SQL,
        "top_days": TOP_DAYS_SQL,
        "promo_days": PROMO_DAYS_SQL,
        "dataset_profile": DATASET_PROFILE_SQL,
        "group_domain_check": GROUP_DOMAIN_CHECK_SQL,
        "series_summary": SERIES_SUMMARY_SQL,
        "split_sizes": SPLIT_SIZES_SQL,
        "split_order": SPLIT_ORDER_SQL,
        "split_overlap": SPLIT_OVERLAP_SQL,
        "temporal_split": TEMPORAL_SPLIT_SQL,
        "dedup_exact": DEDUP_EXACT_SQL,
        "quarantined_series": QUARANTINED_SERIES_SQL,
        "cleaning_stats": CLEANING_STATS_SQL,
        "promo_normalize": PROMO_NORMALIZE_SQL,
        "date_parse_check": DATE_PARSE_CHECK_SQL,
        "numeric_text_check": NUMERIC_TEXT_CHECK_SQL,
        "negative_budget_check": NEGATIVE_BUDGET_CHECK_SQL,
        "date_conflicts": DATE_CONFLICTS_SQL,
        "promo_domain_check": PROMO_DOMAIN_CHECK_SQL,
        "target_invalid_flag": TARGET_INVALID_FLAG_SQL,
        "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
        "calendar_enrich": CALENDAR_ENRICH_SQL,
        "calendar_coverage": CALENDAR_COVERAGE_SQL,
        "unmatched_rows": UNMATCHED_ROWS_SQL,
        "join_reconciliation": JOIN_RECONCILIATION_SQL,
        "verify_join_integrity": VERIFY_JOIN_INTEGRITY_SQL,
        "key_uniqueness": KEY_UNIQUENESS_SQL,
        "load_daily_fact": LOAD_DAILY_FACT_SQL,
        "load_calendar": LOAD_CALENDAR_SQL,
        "control_totals": CONTROL_TOTALS_SQL,
        "column_type_audit": COLUMN_TYPE_AUDIT_SQL,
        "training_frame": TRAINING_FRAME_SQL,
        "median_impute": MEDIAN_IMPUTE_SQL,
        "feature_matrix": FEATURE_MATRIX_SQL,
        "baseline_median": BASELINE_MEDIAN_SQL,
        "baseline_median_by_series": BASELINE_MEDIAN_BY_SERIES_SQL,
        "export_summary_reports": EXPORT_SUMMARY_REPORTS_SQL,
        "request_flags": REQUEST_FLAGS_SQL,
        "before_after": BEFORE_AFTER_SQL,
        "stream_daily_uploads": STREAM_DAILY_UPLOADS_SQL,
        "clean_daily_lenient": CLEAN_DAILY_LENIENT_SQL,
        "defect_listing": DEFECT_LISTING_SQL,
        "row_expectations": ROW_EXPECTATIONS_SQL,
        "schema_contract": SCHEMA_CONTRACT_SQL,
        "preprocessor_audit": PREPROCESSOR_AUDIT_SQL,
    }


# ---------------------------------------------------------------------------
# Exact regression trees, unrolled level by level in SQL
# ---------------------------------------------------------------------------

FEATURE_CTE = """
, med AS (SELECT median(planned_ad_spend_pln) AS m, median(orders) AS target_median, list(DISTINCT day_of_week) AS days
          FROM daily WHERE split = 'train' AND orders IS NOT NULL),
  feat AS (
    SELECT d.shop_id, d.line_code, d.date, d.split, d.orders, d.day_of_week, d.promo, d.planned_ad_spend_pln,
           split = 'train' AND orders IS NOT NULL AS is_train,
           coalesce(d.planned_ad_spend_pln, med.m) AS x0,
""" + ",\n".join(
    f"           CASE WHEN d.day_of_week = {k} AND list_contains(med.days, {k}) THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS x{k + 1}"
    for k in range(7)) + """,
           CAST(d.promo AS DOUBLE) AS x8
    FROM daily d, med)
"""

FEATURE_COUNT = 9


def _pick(prefix: str) -> str:
    return "CASE b.f " + " ".join(f"WHEN {i} THEN {prefix}x{i}" for i in range(FEATURE_COUNT)) + " END"


def tree_ctes(name: str, depth: int) -> str:
    """CTEs growing one exact tree of ``depth`` levels; the last CTE, ``{name}``, holds each row's forecast."""
    xs = ", ".join(f"x{i}" for i in range(FEATURE_COUNT))
    parts = [f", {name}_a0 AS (SELECT shop_id, line_code, date, is_train, orders AS y, {xs}, 1 AS node, TRUE AS active "
             f"FROM feat)"]
    for level in range(depth):
        a, nxt = f"{name}_a{level}", f"{name}_a{level + 1}"
        unpivot = " UNION ALL ".join(
            f"SELECT node, {i} AS f, x{i} AS v, y FROM {a} WHERE is_train AND active" for i in range(FEATURE_COUNT))
        parts.append(f"""
, {name}_s{level} AS (SELECT node, f, v, COUNT(*) AS n, SUM(y) AS s FROM ({unpivot}) GROUP BY node, f, v),
  {name}_c{level} AS (
    SELECT node, f, v,
           SUM(n) OVER (PARTITION BY node, f ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nl,
           SUM(s) OVER (PARTITION BY node, f ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sl,
           SUM(n) OVER (PARTITION BY node, f) AS na, SUM(s) OVER (PARTITION BY node, f) AS sa,
           lead(v) OVER (PARTITION BY node, f ORDER BY v) AS vn
    FROM {name}_s{level}),
  {name}_k{level} AS (
    SELECT node, f, (v + vn) / 2 AS t, sl * sl / nl + (sa - sl) * (sa - sl) / (na - nl) AS score, na, sa
    FROM {name}_c{level} WHERE vn IS NOT NULL),
  {name}_b{level} AS (
    SELECT node, f, t FROM (
        SELECT *, row_number() OVER (PARTITION BY node ORDER BY score DESC, f, t) AS rn FROM {name}_k{level})
    WHERE rn = 1 AND score > sa * sa / na),
  {nxt} AS (
    SELECT a.shop_id, a.line_code, a.date, a.is_train, a.y, {", ".join(f"a.x{i}" for i in range(FEATURE_COUNT))},
           CASE WHEN b.node IS NULL THEN a.node ELSE 2 * a.node + CASE WHEN {_pick("a.")} > b.t THEN 1 ELSE 0 END END
             AS node,
           b.node IS NOT NULL AS active
    FROM {a} a LEFT JOIN {name}_b{level} b ON a.node = b.node AND a.active)""")
    last = f"{name}_a{depth}"
    parts.append(f"""
, {name}_leaf AS (SELECT node, AVG(y) AS value FROM {last} WHERE is_train GROUP BY node),
  {name} AS (SELECT a.shop_id, a.line_code, a.date, l.value AS forecast FROM {last} a JOIN {name}_leaf l USING (node))""")
    return "".join(parts)


MODEL_CTES = FEATURE_CTE + tree_ctes("t3", 3) + tree_ctes("t5", 5) + """
, scored AS (
    SELECT f.shop_id, f.line_code, f.date, f.split, f.orders, f.day_of_week, f.promo, f.planned_ad_spend_pln,
           med.target_median AS base_f, t3.forecast AS t3_f, t5.forecast AS t5_f
    FROM feat f, med
    JOIN t3 ON f.shop_id = t3.shop_id AND f.line_code = t3.line_code AND f.date = t3.date
    JOIN t5 ON f.shop_id = t5.shop_id AND f.line_code = t5.line_code AND f.date = t5.date),
  long AS (
    SELECT shop_id, line_code, date, split, orders, 'baseline_median' AS model, base_f AS forecast FROM scored
    UNION ALL SELECT shop_id, line_code, date, split, orders, 'tree_depth3', t3_f FROM scored
    UNION ALL SELECT shop_id, line_code, date, split, orders, 'tree_depth5', t5_f FROM scored),
  grid AS (SELECT * FROM (VALUES ('baseline_median'), ('tree_depth3'), ('tree_depth5')) m(model),
                         (VALUES ('train'), ('validation'), ('test')) s(split)),
  mae AS (
    SELECT g.model, g.split, coalesce(x.n, 0) AS evaluated_days, x.mae FROM grid g LEFT JOIN (
        SELECT model, split, COUNT(*) AS n, AVG(abs(orders - forecast)) AS mae FROM long WHERE orders IS NOT NULL
        GROUP BY model, split) x USING (model, split))
"""

TREE_DEPTH3_SQL = with_daily(MODEL_CTES + "SELECT shop_id, line_code, date, split, t3_f AS forecast FROM scored")

TREE_DEPTH5_SQL = with_daily(MODEL_CTES + "SELECT shop_id, line_code, date, split, t5_f AS forecast FROM scored")

MAE_BY_SPLIT_SQL = with_daily(MODEL_CTES + "SELECT model, split, evaluated_days, mae FROM mae")

TRAIN_AND_EVALUATE_MODELS_SQL = with_daily(
    MODEL_CTES + "SELECT model, split, round(mae, 4) AS mae, evaluated_days FROM mae WHERE split <> 'test'")

VALIDATION_PREDICTIONS_SQL = with_daily(MODEL_CTES + """
SELECT shop_id, line_code, date, orders AS actual_orders, base_f AS predicted_orders_baseline,
       round_even(t3_f, 2) AS predicted_orders_tree, round_even(abs(orders - base_f), 2) AS abs_error_baseline,
       round_even(abs(orders - t3_f), 2) AS abs_error_tree
FROM scored WHERE split = 'validation' AND orders IS NOT NULL
""")

WORST_ERRORS_SQL = with_daily(MODEL_CTES + """
, r AS (SELECT *, round_even(abs(orders - t3_f), 2) AS abs_error_tree FROM scored
        WHERE split = 'validation' AND orders IS NOT NULL),
  k AS (SELECT *, row_number() OVER (PARTITION BY shop_id, line_code ORDER BY abs_error_tree DESC, date) AS rank FROM r)
SELECT shop_id, line_code, rank, date, day_of_week, promo, planned_ad_spend_pln, orders AS actual_orders,
       round_even(t3_f, 2) AS predicted_orders_tree, abs_error_tree
FROM k WHERE rank <= 5
""")

TEST_PREDICTIONS_SQL = with_daily(MODEL_CTES + """
SELECT shop_id, line_code, date, round_even(orders, 4) AS orders, round_even(base_f, 4) AS baseline_pred,
       round_even(t3_f, 4) AS tree_pred, round_even(abs(orders - base_f), 4) AS baseline_abs_error,
       round_even(abs(orders - t3_f), 4) AS tree_abs_error
FROM scored WHERE split = 'test' AND orders IS NOT NULL
""")

BASELINE_IMPROVEMENT_SQL = with_daily(MODEL_CTES + """
SELECT b.split, b.mae AS baseline_mae, t.mae AS tree_mae, b.mae - t.mae AS diff_mae,
       CASE WHEN b.mae <> 0 THEN 100 * (b.mae - t.mae) / b.mae END AS pct_improvement
FROM mae b JOIN mae t ON b.split = t.split AND b.model = 'baseline_median' AND t.model = 'tree_depth3'
""")

MODEL_COMPARISON_SQL = with_daily(MODEL_CTES + """
, w AS (SELECT model, max(mae) FILTER (WHERE split = 'train') AS train_mae,
               max(mae) FILTER (WHERE split = 'validation') AS validation_mae FROM mae GROUP BY model)
SELECT model, train_mae, validation_mae, validation_mae - train_mae AS gap,
       CASE WHEN model = 'tree_depth5'
            THEN (SELECT validation_mae FROM w WHERE model = 'tree_depth3') - validation_mae END AS gain_over_depth3
FROM w
""")

HOLDOUT_DEGRADATION_SQL = with_daily(MODEL_CTES + """
, w AS (SELECT model, max(mae) FILTER (WHERE split = 'validation') AS validation_mae,
               max(mae) FILTER (WHERE split = 'test') AS test_mae FROM mae
        WHERE model IN ('baseline_median', 'tree_depth3') GROUP BY model)
SELECT model, validation_mae, test_mae, test_mae - validation_mae AS rise,
       CASE WHEN validation_mae <> 0 THEN 100 * (test_mae - validation_mae) / validation_mae END AS pct_rise
FROM w
""")

MAE_BY_WEEKDAY_SQL = with_daily(MODEL_CTES + """
, v AS (SELECT * FROM scored WHERE split = 'validation' AND orders IS NOT NULL)
SELECT day_of_week, COUNT(*) AS days, AVG(abs(orders - base_f)) AS baseline_mae, AVG(abs(orders - t3_f)) AS tree_mae,
       AVG(abs(orders - base_f)) - AVG(abs(orders - t3_f)) AS difference
FROM v GROUP BY ROLLUP (day_of_week)
""")

MAE_BY_SERIES_SQL = with_daily(MODEL_CTES + """
SELECT shop_id, line_code, model, COUNT(*) AS days, AVG(abs(orders - forecast)) AS mae, AVG(orders) AS mean_orders
FROM long WHERE split = 'test' AND orders IS NOT NULL AND model IN ('baseline_median', 'tree_depth3')
GROUP BY shop_id, line_code, model
""")

EVALUATE_TEST_SET_SQL = with_daily(MODEL_CTES + """
, t AS (SELECT * FROM mae WHERE split = 'test' AND model IN ('baseline_median', 'tree_depth3')),
  b AS (SELECT mae AS base FROM t WHERE model = 'baseline_median')
SELECT model, split, round(mae, 4) AS mae, evaluated_days, base - mae AS diff_mae,
       CASE WHEN base <> 0 THEN 100 * (base - mae) / base END AS pct_improvement
FROM t, b
""")


def model_oracle_queries() -> dict[str, str]:
    """Reference SQL for the jobs built on the baseline and the exact trees."""
    return {
        "tree_depth3": TREE_DEPTH3_SQL,
        "tree_depth5": TREE_DEPTH5_SQL,
        "mae_by_split": MAE_BY_SPLIT_SQL,
        "train_and_evaluate_models": TRAIN_AND_EVALUATE_MODELS_SQL,
        "validation_predictions": VALIDATION_PREDICTIONS_SQL,
        "worst_errors": WORST_ERRORS_SQL,
        "test_predictions": TEST_PREDICTIONS_SQL,
        "baseline_improvement": BASELINE_IMPROVEMENT_SQL,
        "model_comparison": MODEL_COMPARISON_SQL,
        "holdout_degradation": HOLDOUT_DEGRADATION_SQL,
        "mae_by_weekday": MAE_BY_WEEKDAY_SQL,
        "mae_by_series": MAE_BY_SERIES_SQL,
        "evaluate_test_set": EVALUATE_TEST_SET_SQL,
    }
