-- Median price of each month against the vehicle types' own price lines.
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
grp AS (SELECT * FROM clean WHERE ymmt_id IS NOT NULL),
zst AS (SELECT ymmt_id, avg(price) AS mu_, stddev_samp(price) AS sd_ FROM grp GROUP BY ymmt_id),
kept AS (
  SELECT s.vin, s.date, s.price, s.miles, s.zip, s.vin_prefix, s.ymmt_id, s.state, s.year_month FROM grp AS s JOIN zst USING (ymmt_id)
  WHERE (CASE WHEN sd_ = 0 THEN 0.0 ELSE abs((price - mu_) / sd_) END) <= 3
),
line AS (
  SELECT ymmt_id, avg(price) AS y_, avg(miles) AS x_,
         CASE WHEN min(miles) = max(miles) THEN 0.0 ELSE regr_slope(price, miles) END AS slope_
  FROM kept GROUP BY ymmt_id HAVING count(*) >= 3
),
rated AS (
  SELECT year_month, price, y_ - slope_ * x_ + slope_ * miles AS expected_
  FROM kept JOIN line USING (ymmt_id) WHERE year_month IS NOT NULL
)
SELECT year_month, count(*) AS sales, 100 * quantile_disc(price / expected_, 0.5) AS price_level
FROM rated WHERE expected_ > 0 GROUP BY year_month
