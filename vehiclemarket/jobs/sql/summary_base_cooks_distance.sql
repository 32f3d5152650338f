-- Per-type trailing 3- and 6-month price statistics after cooks_distance rejection.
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
ln AS (
  SELECT ymmt_id, month_window, count(*) AS n_, avg(miles) AS mx_, avg(price) AS my_, regr_sxx(price, miles) AS sxx_,
         CASE WHEN regr_sxx(price, miles) > 0 THEN regr_sxy(price, miles) / regr_sxx(price, miles) ELSE 0.0 END AS b_,
         var_pop(price) AS vp_
  FROM grp GROUP BY ymmt_id, month_window
),
res AS (
  SELECT s.*, n_, mx_, sxx_, b_, my_ - b_ * mx_ AS a_, vp_, price - (my_ - b_ * mx_) - b_ * miles AS r_
  FROM grp AS s JOIN ln USING (ymmt_id, month_window)
),
ms AS (SELECT ymmt_id, month_window, sum(r_ * r_) / count(*) AS mse_raw_ FROM res GROUP BY ymmt_id, month_window),
sc AS (
  SELECT s.*, CASE WHEN mse_raw_ <= 1e-9 * vp_ THEN 0.0 ELSE mse_raw_ END AS mse_,
         CASE WHEN sxx_ > 0 THEN 1.0 / n_ + pow(miles - mx_, 2) / sxx_ ELSE 0.0 END AS h_
  FROM res AS s JOIN ms USING (ymmt_id, month_window)
),
dd AS (
  SELECT *, CASE WHEN mse_ = 0 OR h_ = 0 OR h_ = 1 THEN 0.0
                 ELSE r_ * r_ * (1 - h_) * (1 - h_) / (2 * mse_ * h_) END AS d_
  FROM sc
),
dm AS (SELECT ymmt_id, month_window, avg(d_) AS dmean_ FROM dd GROUP BY ymmt_id, month_window),
kept AS (SELECT s.vin, s.date, s.price, s.miles, s.zip, s.vin_prefix, s.ymmt_id, s.state, s.year_month, s.month_window FROM dd AS s JOIN dm USING (ymmt_id, month_window) WHERE d_ < 7 * dmean_)
SELECT ymmt_id, CAST(month_window AS INTEGER) AS month_window,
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
HAVING count(*) >= 2
