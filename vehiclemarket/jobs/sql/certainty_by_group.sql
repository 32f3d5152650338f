-- Confidence and price band per vehicle type.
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
grp AS (SELECT * FROM clean WHERE ymmt_id IS NOT NULL)
SELECT ymmt_id, count(*) AS n, 100 * greatest(0.25, least(0.99, 1.15 - 1 / sqrt(count(*)))) AS certainty,
       avg(price) + 1.5 * stddev_samp(price) AS price_above, avg(price) - 1.5 * stddev_samp(price) AS price_below
FROM grp GROUP BY ymmt_id
