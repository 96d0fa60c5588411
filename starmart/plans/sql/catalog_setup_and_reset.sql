-- The size of each gold table before and after the dealer dimension and the fact are rebuilt.
SELECT 'dim_date' AS table_name, count(*) AS rows_before, true AS exists_after_setup, count(*) AS rows_after
FROM stored_date
UNION ALL
SELECT 'dim_model', count(*), true, count(*) FROM stored_model
UNION ALL
SELECT 'dim_branch', count(*), true, count(*) FROM stored_branch
UNION ALL
SELECT 'dim_dealer', count(*), false, (SELECT count(DISTINCT dealer_id) FROM source_cars) FROM stored_dealer
UNION ALL
SELECT 'fact', count(*), true, (SELECT count(*) FROM source_cars) FROM stored_fact
