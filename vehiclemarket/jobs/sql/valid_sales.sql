-- Stored sales with a positive price and plausible mileage.
SELECT * FROM sale_history WHERE price > 0 AND miles > 50 AND miles < 3000000
