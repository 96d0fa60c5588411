-- Each key and attribute pair with its rows, and the number of pairs of the same key.
WITH offered AS (
    SELECT 'date' AS dimension, date_id AS member_key, NULL::VARCHAR AS attribute FROM source_cars
    UNION ALL
    SELECT 'model' AS dimension, model_id AS member_key, split_part(model_id, '-', 1) AS attribute FROM source_cars
    UNION ALL
    SELECT 'branch' AS dimension, branch_id AS member_key, branch_name AS attribute FROM source_cars
    UNION ALL
    SELECT 'dealer' AS dimension, dealer_id AS member_key, dealer_name AS attribute FROM source_cars
)
SELECT dimension, member_key, attribute, count(*) AS row_count,
       count(*) OVER (PARTITION BY dimension, member_key) AS variants
FROM offered
GROUP BY dimension, member_key, attribute
