-- Spread of miles and mean squared residual per vehicle type.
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
ln AS (
  SELECT ymmt_id, CASE WHEN min(miles) = max(miles) THEN 0.0 ELSE regr_slope(price, miles) END AS b_,
         avg(price) AS my_, avg(miles) AS mx_
  FROM grp GROUP BY ymmt_id
)
SELECT ymmt_id, regr_sxx(price, miles) AS normxsq,
       sum(pow(price - (my_ - b_ * mx_) - b_ * miles, 2)) / count(*) AS mse,
       max(price) - min(price) AS price_range, max(miles) - min(miles) AS miles_range
FROM grp JOIN ln USING (ymmt_id) GROUP BY ymmt_id
