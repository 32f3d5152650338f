-- Clean sales kept by mod_z_score rejection within each vehicle type.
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
grp AS (SELECT * FROM clean WHERE ymmt_id IS NOT NULL),
med AS (SELECT ymmt_id, quantile_disc(price, 0.5) AS md_ FROM grp GROUP BY ymmt_id),
dev AS (SELECT s.*, md_, abs(price - md_) AS ad_ FROM grp AS s JOIN med USING (ymmt_id)),
mad AS (SELECT ymmt_id, quantile_disc(ad_, 0.5) AS mad_ FROM dev GROUP BY ymmt_id),
kept AS (
  SELECT s.vin, s.date, s.price, s.miles, s.zip, s.vin_prefix, s.ymmt_id, s.state, s.year_month FROM dev AS s JOIN mad USING (ymmt_id)
  WHERE abs(CASE WHEN mad_ = 0 THEN 0.0 ELSE 0.6745 * (price - md_) / mad_ END) < 3.5
)
SELECT * FROM kept
