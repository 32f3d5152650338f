-- The trailing-window anchor.
SELECT max(date) AS anchor FROM sale_history
