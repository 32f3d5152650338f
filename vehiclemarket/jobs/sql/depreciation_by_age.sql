-- Median price per make, model and age, and its share of the price when newest.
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
models AS (
  SELECT DISTINCT trim(ymmt_id) AS ymmt_id, lower(trim(make)) AS make, lower(trim(model)) AS model, CAST(year AS INTEGER) AS built
  FROM vehicle_types WHERE regexp_full_match(year, '[0-9]{4}') AND make IS NOT NULL AND model IS NOT NULL
),
aged AS (
  SELECT make, model, greatest(CAST(year(date) AS INTEGER) - built, 0) AS age, price
  FROM kept JOIN models USING (ymmt_id) WHERE date IS NOT NULL
),
ranked_prices AS (
  SELECT *, row_number() OVER (PARTITION BY make, model, age ORDER BY price) AS place_,
         count(*) OVER (PARTITION BY make, model, age) AS sales
  FROM aged
),
medians AS (SELECT make, model, age, sales, price AS median_price FROM ranked_prices WHERE place_ = (sales + 1) // 2)
SELECT *, 100.0 * median_price / first_value(median_price) OVER (PARTITION BY make, model ORDER BY age) AS value_kept
FROM medians
