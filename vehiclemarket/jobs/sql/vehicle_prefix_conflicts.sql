-- Catalog prefixes held by more than one row.
SELECT vin_prefix, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(trim(ymmt_id)) FILTER (WHERE ymmt_id IS NOT NULL))), []) AS ymmt_ids
FROM vehicle_types GROUP BY vin_prefix HAVING count(*) >= 2
