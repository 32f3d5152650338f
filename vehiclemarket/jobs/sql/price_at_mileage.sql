-- The z_score summary's price line read at 30,000 and 60,000 miles.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY vin, date
           ORDER BY price DESC NULLS LAST, miles DESC NULLS LAST, zip DESC NULLS LAST,
                    ymmt_id DESC NULLS LAST, state DESC NULLS LAST,
                    vin_prefix DESC NULLS LAST, year_month DESC NULLS LAST) AS rn_
  FROM sale_history
),
deduped AS (
  SELECT vin, date, price, miles, zip, vin_prefix, ymmt_id, state, year_month FROM ranked WHERE rn_ = 1
),
clean AS (
  SELECT * FROM deduped WHERE price > 0 AND miles > 50 AND miles < 3000000
),
anchor AS (SELECT max(date) AS a FROM sale_history),
grp AS (
  SELECT c.*, w.m AS month_window
  FROM clean AS c CROSS JOIN (VALUES (3), (6)) AS w(m) CROSS JOIN anchor
  WHERE c.ymmt_id IS NOT NULL AND c.date > CAST(anchor.a - to_months(w.m) AS DATE)
),
zst AS (SELECT ymmt_id, month_window, avg(price) AS mu_, stddev_samp(price) AS sd_ FROM grp GROUP BY ymmt_id, month_window),
kept AS (
  SELECT s.vin, s.date, s.price, s.miles, s.zip, s.vin_prefix, s.ymmt_id, s.state, s.year_month, s.month_window FROM grp AS s JOIN zst USING (ymmt_id, month_window)
  WHERE (CASE WHEN sd_ = 0 THEN 0.0 ELSE abs((price - mu_) / sd_) END) <= 3
),
base AS (SELECT ymmt_id, CAST(month_window AS INTEGER) AS month_window,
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
FROM kept
GROUP BY ymmt_id, month_window
HAVING count(*) >= 2)
SELECT ymmt_id, month_window, total_records,
       regression_intercept + regression_slope * 30000.0 AS price_at_30000,
       regression_intercept + regression_slope * 60000.0 AS price_at_60000
FROM base
