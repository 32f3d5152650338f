-- Strict lower bound of each trailing window.
SELECT CAST(w.m AS INTEGER) AS month_window, CAST(max(date) - to_months(w.m) AS DATE) AS cutoff
FROM sale_history CROSS JOIN (VALUES (3), (6)) AS w(m)
GROUP BY w.m
