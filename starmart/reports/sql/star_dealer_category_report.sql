-- The stored fact joined to its four dimensions and summed per dealer and category.
SELECT dealer_id, model_category,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       sum(revenue)::DOUBLE / nullif(sum(units_sold), 0) AS revenue_per_unit,
       count(DISTINCT branch_id) AS branches, max(date_id) AS last_date_id
FROM stored_fact
LEFT JOIN stored_date USING (dim_date_id)
LEFT JOIN stored_model USING (dim_model_id)
LEFT JOIN stored_branch USING (dim_branch_id)
LEFT JOIN stored_dealer USING (dim_dealer_id)
GROUP BY dealer_id, model_category
