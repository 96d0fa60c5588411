-- The smallest stored id of each source key, or the next free one in key order.
WITH members AS (
    SELECT DISTINCT 'date' AS dimension, date_id AS member_key FROM source_cars
    UNION ALL
    SELECT DISTINCT 'model' AS dimension, model_id AS member_key FROM source_cars
    UNION ALL
    SELECT DISTINCT 'branch' AS dimension, branch_id AS member_key FROM source_cars
    UNION ALL
    SELECT DISTINCT 'dealer' AS dimension, dealer_id AS member_key FROM source_cars
),
stored AS (
    SELECT 'date' AS dimension, date_id AS member_key, dim_date_id AS id FROM stored_date
    UNION ALL
    SELECT 'model' AS dimension, model_id AS member_key, dim_model_id AS id FROM stored_model
    UNION ALL
    SELECT 'branch' AS dimension, branch_id AS member_key, dim_branch_id AS id FROM stored_branch
    UNION ALL
    SELECT 'dealer' AS dimension, dealer_id AS member_key, dim_dealer_id AS id FROM stored_dealer
)
SELECT dimension, member_key,
       coalesce(
           id, coalesce(highest, 0) + row_number() OVER (PARTITION BY dimension, id IS NULL ORDER BY member_key)
       ) AS surrogate_id,
       id IS NULL AS is_new
FROM members
LEFT JOIN (SELECT dimension, member_key, min(id) AS id FROM stored GROUP BY ALL) USING (dimension, member_key)
LEFT JOIN (SELECT dimension, max(id) AS highest FROM stored GROUP BY ALL) USING (dimension)
WHERE member_key IS NOT NULL
