-- The published per-type summary without its row id.
SELECT ymmt_id, month_window, start_date, end_date, total_records, mean, stdev, certainty, price_total,
       price_above, price_below, regression_slope, regression_intercept, price_depriciation_total,
       miles_depriciation, total_miles
FROM served_summary_base
