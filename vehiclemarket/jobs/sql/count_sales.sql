-- Stored sale rows.
SELECT count(*) AS total FROM sale_history
