-- Month-over-month mean price per vehicle type after z_score rejection.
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
grp AS (SELECT * FROM clean WHERE ymmt_id IS NOT NULL AND year_month IS NOT NULL),
zst AS (SELECT ymmt_id, year_month, avg(price) AS mu_, stddev_samp(price) AS sd_ FROM grp GROUP BY ymmt_id, year_month),
kept AS (
  SELECT s.vin, s.date, s.price, s.miles, s.zip, s.vin_prefix, s.ymmt_id, s.state, s.year_month FROM grp AS s JOIN zst USING (ymmt_id, year_month)
  WHERE (CASE WHEN sd_ = 0 THEN 0.0 ELSE abs((price - mu_) / sd_) END) <= 3
),
ot AS (SELECT ymmt_id, year_month, count(*) AS total_records, CAST(sum(price) AS BIGINT) AS price_total
FROM kept
GROUP BY ymmt_id, year_month),
m AS (
  SELECT ymmt_id, year_month, total_records, price_total / total_records AS mean_price,
         strftime(CAST(strptime(year_month || '-1', '%Y-%m-%d') AS DATE) - INTERVAL 1 MONTH, '%Y') || '-' ||
         CAST(month(CAST(strptime(year_month || '-1', '%Y-%m-%d') AS DATE) - INTERVAL 1 MONTH) AS VARCHAR) AS prev_
  FROM ot
)
SELECT a.ymmt_id, a.year_month, a.total_records, a.mean_price, b.mean_price AS previous_mean_price,
       CASE WHEN b.mean_price > 0 THEN 100.0 * (a.mean_price - b.mean_price) / b.mean_price END AS change_pct
FROM m AS a LEFT JOIN m AS b ON b.ymmt_id = a.ymmt_id AND b.year_month = a.prev_
