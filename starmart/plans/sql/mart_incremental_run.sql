-- The sums of the rows above the mark, and the stored rows of all grains that they do not match.
WITH grains AS (
    SELECT date_id, model_id, branch_id, dealer_id,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM source_cars
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}') AND date_id > (SELECT coalesce(max(last_load), '') FROM load_mark)
    GROUP BY ALL
),
-- A grain with a new member has an id that no stored row uses.
replaced AS (
    SELECT dim_date_id, dim_model_id, dim_branch_id, dim_dealer_id
    FROM grains
    LEFT JOIN (SELECT date_id, min(dim_date_id) AS dim_date_id FROM stored_date GROUP BY 1) USING (date_id)
    LEFT JOIN (SELECT model_id, min(dim_model_id) AS dim_model_id FROM stored_model GROUP BY 1) USING (model_id)
    LEFT JOIN (SELECT branch_id, min(dim_branch_id) AS dim_branch_id FROM stored_branch GROUP BY 1) USING (branch_id)
    LEFT JOIN (SELECT dealer_id, min(dim_dealer_id) AS dim_dealer_id FROM stored_dealer GROUP BY 1) USING (dealer_id)
    WHERE (date_id IS NULL OR dim_date_id IS NOT NULL)
      AND (model_id IS NULL OR dim_model_id IS NOT NULL)
      AND (branch_id IS NULL OR dim_branch_id IS NOT NULL)
      AND (dealer_id IS NULL OR dim_dealer_id IS NOT NULL)
),
kept AS (
    SELECT f.* FROM stored_fact f
    ANTI JOIN replaced r
       ON f.dim_date_id IS NOT DISTINCT FROM r.dim_date_id
      AND f.dim_model_id IS NOT DISTINCT FROM r.dim_model_id
      AND f.dim_branch_id IS NOT DISTINCT FROM r.dim_branch_id
      AND f.dim_dealer_id IS NOT DISTINCT FROM r.dim_dealer_id
),
merged AS (
    SELECT * FROM grains
    UNION ALL
    SELECT date_id, model_id, branch_id, dealer_id, revenue, units_sold
    FROM kept
    LEFT JOIN stored_date USING (dim_date_id)
    LEFT JOIN stored_model USING (dim_model_id)
    LEFT JOIN stored_branch USING (dim_branch_id)
    LEFT JOIN stored_dealer USING (dim_dealer_id)
)
SELECT *, revenue::DOUBLE / nullif(units_sold, 0) AS revenue_per_unit FROM merged
