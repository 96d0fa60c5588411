-- The ids in the stored fact that match no row of their dimension.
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
)
SELECT dimension, id AS orphan_id, count(*) AS fact_rows, sum(revenue)::BIGINT AS revenue
FROM used ANTI JOIN members USING (dimension, id)
GROUP BY dimension, id
