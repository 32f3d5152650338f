-- Clean sales with fewer miles than the vehicle had at an earlier sale.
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
named AS (
  SELECT *, translate(trim(vin), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vehicle_ FROM clean
)
SELECT a.vin, a.date, a.ymmt_id, a.miles, max(b.miles) AS earlier_miles
FROM named AS a JOIN named AS b ON a.vehicle_ = b.vehicle_ AND b.date < a.date
GROUP BY a.vin, a.date, a.ymmt_id, a.miles
HAVING max(b.miles) > a.miles
