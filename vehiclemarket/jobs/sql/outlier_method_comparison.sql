-- Clean sales per vehicle type and how many each method keeps.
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
zst_z AS (SELECT ymmt_id, avg(price) AS mu_, stddev_samp(price) AS sd_ FROM grp GROUP BY ymmt_id),
kept_z AS (
  SELECT s.vin, s.date, s.price, s.miles, s.zip, s.vin_prefix, s.ymmt_id, s.state, s.year_month FROM grp AS s JOIN zst_z USING (ymmt_id)
  WHERE (CASE WHEN sd_ = 0 THEN 0.0 ELSE abs((price - mu_) / sd_) END) <= 3
),
med_m AS (SELECT ymmt_id, quantile_disc(price, 0.5) AS md_ FROM grp GROUP BY ymmt_id),
dev_m AS (SELECT s.*, md_, abs(price - md_) AS ad_ FROM grp AS s JOIN med_m USING (ymmt_id)),
mad_m AS (SELECT ymmt_id, quantile_disc(ad_, 0.5) AS mad_ FROM dev_m GROUP BY ymmt_id),
kept_m AS (
  SELECT s.vin, s.date, s.price, s.miles, s.zip, s.vin_prefix, s.ymmt_id, s.state, s.year_month FROM dev_m AS s JOIN mad_m USING (ymmt_id)
  WHERE abs(CASE WHEN mad_ = 0 THEN 0.0 ELSE 0.6745 * (price - md_) / mad_ END) < 3.5
),
ln_c AS (
  SELECT ymmt_id, count(*) AS n_, avg(miles) AS mx_, avg(price) AS my_, regr_sxx(price, miles) AS sxx_,
         CASE WHEN regr_sxx(price, miles) > 0 THEN regr_sxy(price, miles) / regr_sxx(price, miles) ELSE 0.0 END AS b_,
         var_pop(price) AS vp_
  FROM grp GROUP BY ymmt_id
),
res_c AS (
  SELECT s.*, n_, mx_, sxx_, b_, my_ - b_ * mx_ AS a_, vp_, price - (my_ - b_ * mx_) - b_ * miles AS r_
  FROM grp AS s JOIN ln_c USING (ymmt_id)
),
ms_c AS (SELECT ymmt_id, sum(r_ * r_) / count(*) AS mse_raw_ FROM res_c GROUP BY ymmt_id),
sc_c AS (
  SELECT s.*, CASE WHEN mse_raw_ <= 1e-9 * vp_ THEN 0.0 ELSE mse_raw_ END AS mse_,
         CASE WHEN sxx_ > 0 THEN 1.0 / n_ + pow(miles - mx_, 2) / sxx_ ELSE 0.0 END AS h_
  FROM res_c AS s JOIN ms_c USING (ymmt_id)
),
dd_c AS (
  SELECT *, CASE WHEN mse_ = 0 OR h_ = 0 OR h_ = 1 THEN 0.0
                 ELSE r_ * r_ * (1 - h_) * (1 - h_) / (2 * mse_ * h_) END AS d_
  FROM sc_c
),
dm_c AS (SELECT ymmt_id, avg(d_) AS dmean_ FROM dd_c GROUP BY ymmt_id),
kept_c AS (SELECT s.vin, s.date, s.price, s.miles, s.zip, s.vin_prefix, s.ymmt_id, s.state, s.year_month FROM dd_c AS s JOIN dm_c USING (ymmt_id) WHERE d_ < 7 * dmean_),
base AS (SELECT ymmt_id, count(*) AS sales FROM grp GROUP BY ymmt_id)
SELECT ymmt_id, sales,
       (SELECT count(*) FROM kept_z AS k WHERE k.ymmt_id = base.ymmt_id) AS kept_z,
       (SELECT count(*) FROM kept_m AS k WHERE k.ymmt_id = base.ymmt_id) AS kept_mod_z,
       (SELECT count(*) FROM kept_c AS k WHERE k.ymmt_id = base.ymmt_id) AS kept_cooks
FROM base
