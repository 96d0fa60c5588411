-- The source's sums per grain, and the stored rows of all other grains.
WITH keyed AS (
    SELECT dim_date_id, dim_model_id, dim_branch_id, dim_dealer_id, revenue, units_sold
    FROM source_cars
    LEFT JOIN (SELECT date_id, min(dim_date_id) AS dim_date_id FROM stored_date GROUP BY 1) USING (date_id)
    LEFT JOIN (SELECT model_id, min(dim_model_id) AS dim_model_id FROM stored_model GROUP BY 1) USING (model_id)
    LEFT JOIN (SELECT branch_id, min(dim_branch_id) AS dim_branch_id FROM stored_branch GROUP BY 1) USING (branch_id)
    LEFT JOIN (SELECT dealer_id, min(dim_dealer_id) AS dim_dealer_id FROM stored_dealer GROUP BY 1) USING (dealer_id)
),
grains AS (
    SELECT dim_date_id, dim_model_id, dim_branch_id, dim_dealer_id,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM keyed
    GROUP BY ALL
),
merged AS (
    SELECT * FROM grains
    UNION ALL BY NAME
    SELECT f.* FROM stored_fact f
    ANTI JOIN grains g
       ON f.dim_date_id IS NOT DISTINCT FROM g.dim_date_id
      AND f.dim_model_id IS NOT DISTINCT FROM g.dim_model_id
      AND f.dim_branch_id IS NOT DISTINCT FROM g.dim_branch_id
      AND f.dim_dealer_id IS NOT DISTINCT FROM g.dim_dealer_id
)
SELECT revenue, units_sold, revenue::DOUBLE / nullif(units_sold, 0) AS revenue_per_unit,
       dim_date_id, dim_model_id, dim_branch_id, dim_dealer_id
FROM merged
