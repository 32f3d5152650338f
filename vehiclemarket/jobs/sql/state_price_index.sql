-- Each state's z_score mean price against the type's mean over all states.
WITH ranked_b AS (
  SELECT *, row_number() OVER (
           PARTITION BY vin, date
           ORDER BY price DESC NULLS LAST, miles DESC NULLS LAST, zip DESC NULLS LAST,
                    ymmt_id DESC NULLS LAST, state DESC NULLS LAST,
                    vin_prefix DESC NULLS LAST, year_month DESC NULLS LAST) AS rn_
  FROM sale_history
),
deduped_b AS (
  SELECT vin, date, price, miles, zip, vin_prefix, ymmt_id, state, year_month FROM ranked_b WHERE rn_ = 1
),
clean_b AS (
  SELECT * FROM deduped_b WHERE price > 0 AND miles > 50 AND miles < 3000000
),
anchor_b AS (SELECT max(date) AS a FROM sale_history),
grp_b AS (
  SELECT c.*, w.m AS month_window
  FROM clean_b AS c CROSS JOIN (VALUES (3), (6)) AS w(m) CROSS JOIN anchor_b
  WHERE c.ymmt_id IS NOT NULL AND c.date > CAST(anchor_b.a - to_months(w.m) AS DATE)
),
zst_b AS (SELECT ymmt_id, month_window, avg(price) AS mu_, stddev_samp(price) AS sd_ FROM grp_b GROUP BY ymmt_id, month_window),
kept_b AS (
  SELECT s.vin, s.date, s.price, s.miles, s.zip, s.vin_prefix, s.ymmt_id, s.state, s.year_month, s.month_window FROM grp_b AS s JOIN zst_b USING (ymmt_id, month_window)
  WHERE (CASE WHEN sd_ = 0 THEN 0.0 ELSE abs((price - mu_) / sd_) END) <= 3
),
sum_b AS (SELECT ymmt_id, CAST(month_window AS INTEGER) AS month_window,
  min(date) AS start_date,
  max(date) AS end_date,
  count(*) AS total_records,
  avg(price) AS mean,
  stddev_samp(price) AS stdev,
  100 * greatest(0.25, least(0.99, 1.15 - 1 / sqrt(count(*)))) AS certainty,
  CAST(sum(price) AS BIGINT) AS price_total,
  avg(price) + 1.5 * stddev_samp(price) AS price_above,
  avg(price) - 1.5 * stddev_samp(price) AS price_below,
  CASE WHEN min(miles) = max(miles) THEN 0.0 ELSE regr_slope(price, miles) END AS regression_slope,
  avg(price) - (CASE WHEN min(miles) = max(miles) THEN 0.0 ELSE regr_slope(price, miles) END) * avg(miles) AS regression_intercept,
  max(price) - min(price) AS price_depriciation_total,
  max(miles) - min(miles) AS miles_depriciation,
  CAST(sum(miles) AS BIGINT) AS total_miles
FROM kept_b
GROUP BY ymmt_id, month_window
HAVING count(*) >= 2),
ranked_s AS (
  SELECT *, row_number() OVER (
           PARTITION BY vin, date
           ORDER BY price DESC NULLS LAST, miles DESC NULLS LAST, zip DESC NULLS LAST,
                    ymmt_id DESC NULLS LAST, state DESC NULLS LAST,
                    vin_prefix DESC NULLS LAST, year_month DESC NULLS LAST) AS rn_
  FROM sale_history
),
deduped_s AS (
  SELECT vin, date, price, miles, zip, vin_prefix, ymmt_id, state, year_month FROM ranked_s WHERE rn_ = 1
),
clean_s AS (
  SELECT * FROM deduped_s WHERE price > 0 AND miles > 50 AND miles < 3000000
),
anchor_s AS (SELECT max(date) AS a FROM sale_history),
grp_s AS (
  SELECT c.*, w.m AS month_window
  FROM clean_s AS c CROSS JOIN (VALUES (3), (6)) AS w(m) CROSS JOIN anchor_s
  WHERE c.ymmt_id IS NOT NULL AND c.state IS NOT NULL AND c.date > CAST(anchor_s.a - to_months(w.m) AS DATE)
),
zst_s AS (SELECT ymmt_id, state, month_window, avg(price) AS mu_, stddev_samp(price) AS sd_ FROM grp_s GROUP BY ymmt_id, state, month_window),
kept_s AS (
  SELECT s.vin, s.date, s.price, s.miles, s.zip, s.vin_prefix, s.ymmt_id, s.state, s.year_month, s.month_window FROM grp_s AS s JOIN zst_s USING (ymmt_id, state, month_window)
  WHERE (CASE WHEN sd_ = 0 THEN 0.0 ELSE abs((price - mu_) / sd_) END) <= 3
),
sum_s AS (SELECT ymmt_id, state, CAST(month_window AS INTEGER) AS month_window,
  min(date) AS start_date,
  max(date) AS end_date,
  count(*) AS total_records,
  avg(price) AS mean,
  stddev_samp(price) AS stdev,
  100 * greatest(0.25, least(0.99, 1.15 - 1 / sqrt(count(*)))) AS certainty,
  CAST(sum(price) AS BIGINT) AS price_total,
  avg(price) + 1.5 * stddev_samp(price) AS price_above,
  avg(price) - 1.5 * stddev_samp(price) AS price_below,
  CASE WHEN min(miles) = max(miles) THEN 0.0 ELSE regr_slope(price, miles) END AS regression_slope,
  avg(price) - (CASE WHEN min(miles) = max(miles) THEN 0.0 ELSE regr_slope(price, miles) END) * avg(miles) AS regression_intercept,
  max(price) - min(price) AS price_depriciation_total,
  max(miles) - min(miles) AS miles_depriciation,
  CAST(sum(miles) AS BIGINT) AS total_miles
FROM kept_s
GROUP BY ymmt_id, state, month_window
HAVING count(*) >= 2)
SELECT s.ymmt_id, s.state, s.month_window, s.total_records AS state_records, s.mean AS state_mean,
       b.mean AS national_mean, CASE WHEN b.mean <> 0 THEN 100.0 * s.mean / b.mean END AS price_index
FROM sum_s AS s JOIN sum_b AS b ON b.ymmt_id = s.ymmt_id AND b.month_window = s.month_window
