-- The source grains that the stored fact lacks or holds with other sums.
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
stored AS (
    SELECT dim_date_id, dim_model_id, dim_branch_id, dim_dealer_id, true AS is_stored,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM stored_fact
    GROUP BY dim_date_id, dim_model_id, dim_branch_id, dim_dealer_id
)
SELECT g.dim_date_id, g.dim_model_id, g.dim_branch_id, g.dim_dealer_id,
       CASE WHEN f.is_stored THEN 'update' ELSE 'insert' END AS action,
       f.revenue AS old_revenue, f.units_sold AS old_units, g.revenue AS new_revenue, g.units_sold AS new_units
FROM grains g
LEFT JOIN stored f
   ON f.dim_date_id IS NOT DISTINCT FROM g.dim_date_id
  AND f.dim_model_id IS NOT DISTINCT FROM g.dim_model_id
  AND f.dim_branch_id IS NOT DISTINCT FROM g.dim_branch_id
  AND f.dim_dealer_id IS NOT DISTINCT FROM g.dim_dealer_id
WHERE f.is_stored IS NULL OR f.revenue IS DISTINCT FROM g.revenue OR f.units_sold IS DISTINCT FROM g.units_sold
