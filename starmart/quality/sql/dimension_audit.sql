-- Per stored dimension: null and repeated keys, unused rows and ids beyond 32 bits.
WITH members AS (
    SELECT 'date' AS dimension, dim_date_id AS id, date_id AS member_key FROM stored_date
    UNION ALL
    SELECT 'model' AS dimension, dim_model_id AS id, model_id AS member_key FROM stored_model
    UNION ALL
    SELECT 'branch' AS dimension, dim_branch_id AS id, branch_id AS member_key FROM stored_branch
    UNION ALL
    SELECT 'dealer' AS dimension, dim_dealer_id AS id, dealer_id AS member_key FROM stored_dealer
),
used AS (
    SELECT 'date' AS dimension, dim_date_id AS id, revenue FROM stored_fact
    UNION ALL
    SELECT 'model' AS dimension, dim_model_id AS id, revenue FROM stored_fact
    UNION ALL
    SELECT 'branch' AS dimension, dim_branch_id AS id, revenue FROM stored_fact
    UNION ALL
    SELECT 'dealer' AS dimension, dim_dealer_id AS id, revenue FROM stored_fact
),
checked AS (
    SELECT *, count(*) OVER (PARTITION BY dimension, member_key) AS key_rows,
           EXISTS (SELECT 1 FROM used u WHERE u.dimension = m.dimension AND u.id = m.id) AS is_used
    FROM members m
)
SELECT dimension, count(id) AS row_count,
       count(id) - count(member_key) AS null_keys,
       count(DISTINCT member_key) FILTER (key_rows > 1) AS repeated_keys,
       count(id) FILTER (NOT is_used) AS unused_rows,
       count(id) FILTER (id NOT BETWEEN -2147483648 AND 2147483647) AS wide_ids,
       max(id) AS max_id
FROM (VALUES ('date'), ('model'), ('branch'), ('dealer')) AS dimensions(dimension)
LEFT JOIN checked USING (dimension)
GROUP BY dimension
