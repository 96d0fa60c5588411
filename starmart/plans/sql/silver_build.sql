-- Every source row with its model category and unit price.
SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id, sale_day, sale_month, sale_year,
       branch_name, model_name, dealer_name,
       split_part(model_id, '-', 1) AS model_category,
       revenue::DOUBLE / nullif(units_sold, 0) AS revenue_per_unit
FROM source_cars
