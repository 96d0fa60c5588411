-- Every stored fact row with each id replaced by the smallest id of the same business key.
WITH date_ids AS (
    SELECT dim_date_id AS id, min(dim_date_id) OVER (PARTITION BY date_id) AS survivor
    FROM stored_date WHERE date_id IS NOT NULL
),
model_ids AS (
    SELECT dim_model_id AS id, min(dim_model_id) OVER (PARTITION BY model_id) AS survivor
    FROM stored_model WHERE model_id IS NOT NULL
),
branch_ids AS (
    SELECT dim_branch_id AS id, min(dim_branch_id) OVER (PARTITION BY branch_id) AS survivor
    FROM stored_branch WHERE branch_id IS NOT NULL
),
dealer_ids AS (
    SELECT dim_dealer_id AS id, min(dim_dealer_id) OVER (PARTITION BY dealer_id) AS survivor
    FROM stored_dealer WHERE dealer_id IS NOT NULL
)
SELECT coalesce(date_ids.survivor, f.dim_date_id) AS dim_date_id,
       coalesce(model_ids.survivor, f.dim_model_id) AS dim_model_id,
       coalesce(branch_ids.survivor, f.dim_branch_id) AS dim_branch_id,
       coalesce(dealer_ids.survivor, f.dim_dealer_id) AS dim_dealer_id,
       revenue, units_sold,
       (date_ids.survivor <> date_ids.id
        OR model_ids.survivor <> model_ids.id
        OR branch_ids.survivor <> branch_ids.id
        OR dealer_ids.survivor <> dealer_ids.id) IS TRUE AS repointed
FROM stored_fact f
LEFT JOIN date_ids ON date_ids.id = f.dim_date_id
LEFT JOIN model_ids ON model_ids.id = f.dim_model_id
LEFT JOIN branch_ids ON branch_ids.id = f.dim_branch_id
LEFT JOIN dealer_ids ON dealer_ids.id = f.dim_dealer_id
