-- The source's sums per grain within the range, and the stored rows outside it.
WITH keyed AS (
    SELECT dim_date_id, dim_model_id, dim_branch_id, dim_dealer_id, revenue, units_sold
    FROM source_cars
    LEFT JOIN (SELECT date_id, min(dim_date_id) AS dim_date_id FROM stored_date GROUP BY 1) USING (date_id)
    LEFT JOIN (SELECT model_id, min(dim_model_id) AS dim_model_id FROM stored_model GROUP BY 1) USING (model_id)
    LEFT JOIN (SELECT branch_id, min(dim_branch_id) AS dim_branch_id FROM stored_branch GROUP BY 1) USING (branch_id)
    LEFT JOIN (SELECT dealer_id, min(dim_dealer_id) AS dim_dealer_id FROM stored_dealer GROUP BY 1) USING (dealer_id)
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}') AND date_id BETWEEN 'DT01097' AND 'DT01461'
),
grains AS (
    SELECT dim_date_id, dim_model_id, dim_branch_id, dim_dealer_id,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM keyed
    GROUP BY ALL
),
reloaded AS (
    SELECT dim_date_id FROM stored_date
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}') AND date_id BETWEEN 'DT01097' AND 'DT01461'
)
SELECT * FROM grains
UNION ALL BY NAME
SELECT * FROM stored_fact ANTI JOIN reloaded USING (dim_date_id)
