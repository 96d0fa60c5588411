-- Every source row with the smallest stored id of each of its keys.
WITH keyed AS (
    SELECT dim_date_id, dim_model_id, dim_branch_id, dim_dealer_id, revenue, units_sold
    FROM source_cars
    LEFT JOIN (SELECT date_id, min(dim_date_id) AS dim_date_id FROM stored_date GROUP BY 1) USING (date_id)
    LEFT JOIN (SELECT model_id, min(dim_model_id) AS dim_model_id FROM stored_model GROUP BY 1) USING (model_id)
    LEFT JOIN (SELECT branch_id, min(dim_branch_id) AS dim_branch_id FROM stored_branch GROUP BY 1) USING (branch_id)
    LEFT JOIN (SELECT dealer_id, min(dim_dealer_id) AS dim_dealer_id FROM stored_dealer GROUP BY 1) USING (dealer_id)
)
SELECT revenue, units_sold, revenue::DOUBLE / nullif(units_sold, 0) AS revenue_per_unit,
       dim_date_id, dim_model_id, dim_branch_id, dim_dealer_id
FROM keyed
