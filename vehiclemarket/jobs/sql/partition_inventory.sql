-- Rows and date range per month label.
SELECT year_month, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM sale_history GROUP BY year_month
