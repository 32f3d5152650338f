-- Clean sales tagged with each trailing window that holds them.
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
anchor AS (SELECT max(date) AS a FROM sale_history)
SELECT c.*, CAST(w.m AS INTEGER) AS month_window
FROM clean AS c CROSS JOIN (VALUES (3), (6)) AS w(m) CROSS JOIN anchor
WHERE c.date > CAST(anchor.a - to_months(w.m) AS DATE)
