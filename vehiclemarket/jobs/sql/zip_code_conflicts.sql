-- Zip numbers held by more than one zip-list row.
WITH z AS (
  SELECT TRY_CAST(CASE WHEN ltrim(zipcode, '0') = '' THEN '0' ELSE ltrim(zipcode, '0') END AS INTEGER) AS zip, state
  FROM zip_states WHERE regexp_full_match(zipcode, '[0-9]+')
)
SELECT zip, count(*) AS rows, coalesce(list_sort(list_distinct(list(state) FILTER (WHERE state IS NOT NULL))), []) AS states
FROM z WHERE zip IS NOT NULL GROUP BY zip HAVING count(*) >= 2
