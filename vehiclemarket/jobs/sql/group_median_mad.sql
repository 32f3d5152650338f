-- Exact lower median price and MAD per vehicle type.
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
med AS (SELECT ymmt_id, quantile_disc(price, 0.5) AS md_ FROM grp GROUP BY ymmt_id)
SELECT ymmt_id, CAST(any_value(md_) AS DOUBLE) AS median_y, CAST(quantile_disc(abs(price - md_), 0.5) AS DOUBLE) AS median_abs_deviation_y
FROM grp JOIN med USING (ymmt_id) GROUP BY ymmt_id ORDER BY ymmt_id
