-- Rows, models, units and the range of unit prices per category.
SELECT split_part(model_id, '-', 1) AS model_category, count(*) AS row_count,
       count(DISTINCT model_id) AS models, sum(units_sold)::BIGINT AS units_sold,
       min(revenue::DOUBLE / nullif(units_sold, 0)) AS min_price,
       max(revenue::DOUBLE / nullif(units_sold, 0)) AS max_price
FROM source_cars
GROUP BY model_category
