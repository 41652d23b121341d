-- Reference SQL (DuckDB) for the checked daily table, written independently of
-- the Spark code. It ends in the CTE "daily"; report queries append their own
-- CTEs and final SELECT after it. Tables: daily_uploads, calendar_days.
WITH u AS (
    SELECT shop_id, line_code,
           CAST(date AS VARCHAR) AS d_raw, CAST(promo AS VARCHAR) AS p_raw,
           CAST(planned_ad_spend_pln AS VARCHAR) AS b_raw, CAST(orders AS VARCHAR) AS o_raw,
           CAST(visits AS VARCHAR) AS v_raw, CAST(revenue_pln AS VARCHAR) AS r_raw
    FROM daily_uploads
),
s AS (
    SELECT *,
           regexp_replace(d_raw, '^\s+|\s+$', '', 'g') AS d_s,
           regexp_replace(p_raw, '^\s+|\s+$', '', 'g') AS p_s,
           regexp_replace(b_raw, '^\s+|\s+$', '', 'g') AS b_s,
           regexp_replace(o_raw, '^\s+|\s+$', '', 'g') AS o_s,
           regexp_replace(v_raw, '^\s+|\s+$', '', 'g') AS v_s,
           regexp_replace(r_raw, '^\s+|\s+$', '', 'g') AS r_s
    FROM u
),
canon AS (
    SELECT shop_id, line_code,
           CASE WHEN d_raw IS NULL OR lower(d_s) IN ('', 'nan') THEN NULL ELSE d_raw END AS dk,
           CASE WHEN p_raw IS NULL OR lower(p_s) IN ('', 'nan') THEN NULL ELSE p_raw END AS pk,
           lower(p_s) AS p_text,
           CASE WHEN b_raw IS NULL OR lower(b_s) IN ('', 'nan') THEN NULL
                WHEN regexp_full_match(b_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
                ELSE b_raw END AS b_txt,
           CASE WHEN b_raw IS NOT NULL AND lower(b_s) NOT IN ('', 'nan')
                 AND regexp_full_match(b_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(b_s AS DOUBLE) + 0.0 END AS b_num,
           CASE WHEN o_raw IS NULL OR lower(o_s) IN ('', 'nan') THEN NULL
                WHEN regexp_full_match(o_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
                ELSE o_raw END AS o_txt,
           CASE WHEN o_raw IS NOT NULL AND lower(o_s) NOT IN ('', 'nan')
                 AND regexp_full_match(o_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(o_s AS DOUBLE) + 0.0 END AS o_num,
           CASE WHEN v_raw IS NULL OR lower(v_s) IN ('', 'nan') THEN NULL
                WHEN regexp_full_match(v_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
                ELSE v_raw END AS v_txt,
           CASE WHEN v_raw IS NOT NULL AND lower(v_s) NOT IN ('', 'nan')
                 AND regexp_full_match(v_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(v_s AS DOUBLE) + 0.0 END AS v_num,
           CASE WHEN r_raw IS NULL OR lower(r_s) IN ('', 'nan') THEN NULL
                WHEN regexp_full_match(r_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
                ELSE r_raw END AS r_txt,
           CASE WHEN r_raw IS NOT NULL AND lower(r_s) NOT IN ('', 'nan')
                 AND regexp_full_match(r_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(r_s AS DOUBLE) + 0.0 END AS r_num
    FROM s
),
dedup AS (
    SELECT shop_id, line_code, dk, pk, b_txt, b_num, o_txt, o_num, v_txt, v_num, r_txt, r_num,
           COUNT(*) AS copies, MIN(p_text) AS promo_text
    FROM canon
    GROUP BY ALL
),
parts AS (
    SELECT *,
           CASE WHEN regexp_full_match(dk, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(split_part(dk, '-', 1) AS INTEGER) END AS yy,
           CASE WHEN regexp_full_match(dk, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(split_part(dk, '-', 2) AS INTEGER) END AS mm,
           CASE WHEN regexp_full_match(dk, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(split_part(dk, '-', 3) AS INTEGER) END AS dd,
           lower(regexp_replace(pk, '^\s+|\s+$', '', 'g')) AS ptok
    FROM dedup
),
parsed AS (
    SELECT *,
           CASE WHEN yy >= 1 AND mm BETWEEN 1 AND 12 AND dd >= 1
                 AND dd <= day(last_day(make_date(yy, least(greatest(mm, 1), 12), 1)))
                THEN make_date(yy, mm, dd) END AS day,
           CASE WHEN ptok IN ('1', 'yes') THEN 1 WHEN ptok = '0' THEN 0 END AS promo_v
    FROM parts
),
cal AS (
    SELECT CAST(date AS DATE) AS cal_date, CAST(day_of_week AS INTEGER) AS cal_dow,
           CAST(is_weekend AS INTEGER) AS cal_weekend
    FROM calendar_days
),
flagged AS (
    SELECT p.*,
           COUNT(*) OVER (PARTITION BY shop_id, line_code, day) AS day_rows,
           c.cal_dow, c.cal_date IS NOT NULL AS in_cal
    FROM parsed p LEFT JOIN cal c ON p.day = c.cal_date
),
series_rules AS (
    SELECT shop_id, line_code,
           CAST(SUM(copies) AS BIGINT) AS raw_rows,
           COUNT(*) AS kept_rows,
           COUNT(*) FILTER (WHERE promo_v IS NULL) AS n_promo_domain,
           COUNT(*) FILTER (WHERE day IS NULL) AS n_date_format,
           COUNT(*) FILTER (WHERE day IS NOT NULL AND day_rows > 1) AS n_date_conflict,
           COUNT(*) FILTER (WHERE b_txt IS NOT NULL) AS n_budget_text,
           COUNT(*) FILTER (WHERE b_num < 0) AS n_budget_negative,
           COUNT(*) FILTER (WHERE o_txt IS NOT NULL) AS n_orders_text,
           COUNT(*) FILTER (WHERE day IS NOT NULL AND NOT in_cal) AS n_calendar_coverage
    FROM flagged
    GROUP BY shop_id, line_code
),
kept_series AS (
    SELECT shop_id, line_code FROM series_rules
    WHERE n_promo_domain = 0 AND n_date_format = 0 AND n_date_conflict = 0 AND n_budget_text = 0
      AND n_budget_negative = 0 AND n_orders_text = 0 AND n_calendar_coverage = 0
),
daily AS (
    SELECT f.shop_id, f.line_code, f.day AS date, CAST(f.promo_v AS INTEGER) AS promo,
           f.b_num AS planned_ad_spend_pln,
           CASE WHEN f.o_num < 0 OR f.o_num <> floor(f.o_num) THEN NULL ELSE f.o_num END AS orders,
           CAST(trunc(f.v_num) AS BIGINT) AS visits,
           f.r_num AS revenue_pln,
           CAST(CASE WHEN f.o_num < 0 OR f.o_num <> floor(f.o_num) THEN 1 ELSE 0 END AS INTEGER) AS orders_invalid,
           f.cal_dow AS day_of_week,
           CASE WHEN f.day <= DATE '2024-10-31' THEN 'train'
                WHEN f.day <= DATE '2025-05-31' THEN 'validation'
                ELSE 'test' END AS split
    FROM flagged f
    JOIN kept_series k ON f.shop_id = k.shop_id AND f.line_code = k.line_code
)
