-- Per dump file, lines repeating an earlier delivery of their sale.
WITH parts AS (
  SELECT *,
         regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AS date_shape_,
         TRY_CAST(split_part(date, '-', 1) AS INTEGER) AS y_,
         TRY_CAST(split_part(date, '-', 2) AS INTEGER) AS m_,
         TRY_CAST(split_part(date, '-', 3) AS INTEGER) AS d_
  FROM sale_dump_rows
),
typed AS (
  SELECT dump_file, line_no, dump_time, vin,
         date AS date_text, price AS price_text, miles AS miles_text, zip AS zip_text,
         CASE WHEN date_shape_ AND m_ BETWEEN 1 AND 12 AND y_ >= 1
                   AND d_ BETWEEN 1 AND day(last_day(make_date(y_, m_, 1)))
              THEN make_date(y_, m_, d_) END AS date,
         CASE WHEN regexp_full_match(price, '-?[0-9]+') THEN TRY_CAST(price AS BIGINT) END AS price,
         CASE WHEN regexp_full_match(miles, '-?[0-9]+') THEN TRY_CAST(miles AS BIGINT) END AS miles,
         CASE WHEN regexp_full_match(zip, '-?[0-9]+') THEN TRY_CAST(zip AS INTEGER) END AS zip
  FROM parts
),
flagged AS (
  SELECT *,
         list_filter([CASE WHEN date_text IS NOT NULL AND date IS NULL THEN 'date' END,
                      CASE WHEN price_text IS NOT NULL AND price IS NULL THEN 'price' END,
                      CASE WHEN miles_text IS NOT NULL AND miles IS NULL THEN 'miles' END,
                      CASE WHEN zip_text IS NOT NULL AND zip IS NULL THEN 'zip' END], lambda x: x IS NOT NULL) AS failed
  FROM typed
),
parsed AS (SELECT * FROM flagged WHERE len(failed) = 0),
dated AS (SELECT * FROM parsed WHERE vin IS NOT NULL AND date IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vin, date ORDER BY dump_time, dump_file, line_no) AS k_,
         first_value(price) OVER (PARTITION BY vin, date ORDER BY dump_time, dump_file, line_no) AS first_price_
  FROM dated
),
per_file AS (
  SELECT dump_file, count(*) FILTER (WHERE k_ > 1) AS repeats,
         count(*) FILTER (WHERE k_ > 1 AND price IS DISTINCT FROM first_price_) AS price_changes
  FROM ranked GROUP BY dump_file
),
totals AS (SELECT dump_file, min(dump_time) AS dump_time, count(*) AS lines FROM parsed GROUP BY dump_file)
SELECT t.dump_file, t.dump_time, t.lines, coalesce(p.repeats, 0) AS repeats, coalesce(p.price_changes, 0) AS price_changes
FROM totals AS t LEFT JOIN per_file AS p USING (dump_file)
