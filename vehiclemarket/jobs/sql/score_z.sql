-- Price z-score of each clean sale within its vehicle type.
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
zst AS (SELECT ymmt_id, avg(price) AS price_mean, stddev_samp(price) AS price_stddev FROM grp GROUP BY ymmt_id)
SELECT vin, date, ymmt_id, price, miles, price_mean, price_stddev,
       CASE WHEN price_stddev = 0 THEN 0.0 ELSE abs((price - price_mean) / price_stddev) END AS z_index
FROM grp JOIN zst USING (ymmt_id)
