-- Every stored row with a fresh model_category, then the new keys numbered on from the greatest id.
WITH members AS (
    SELECT DISTINCT model_id, split_part(model_id, '-', 1) AS model_category
    FROM source_cars
    WHERE model_id IS NOT NULL
)
SELECT s.model_id,
       CASE WHEN m.model_id IS NULL THEN s.model_category ELSE m.model_category END AS model_category,
       s.dim_model_id, s.dim_model_id AS stored_id
FROM stored_model s LEFT JOIN members m ON s.model_id = m.model_id
UNION ALL
SELECT model_id, model_category,
       (SELECT coalesce(max(dim_model_id), 0) FROM stored_model) + row_number() OVER (ORDER BY model_id), NULL
FROM members ANTI JOIN stored_model USING (model_id)
