-- One member per model_id, numbered from 1 in key order.
WITH members AS (
    SELECT DISTINCT model_id, split_part(model_id, '-', 1) AS model_category
    FROM source_cars
    WHERE model_id IS NOT NULL
)
SELECT model_id, model_category, row_number() OVER (ORDER BY model_id) AS dim_model_id
FROM members
