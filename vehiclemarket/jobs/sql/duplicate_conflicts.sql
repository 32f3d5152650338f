-- (vin, date) pairs stored more than once.
SELECT vin, date, count(*) AS rows, count(DISTINCT price) AS prices, min(price) AS min_price, max(price) AS max_price
FROM sale_history GROUP BY vin, date HAVING count(*) >= 2
