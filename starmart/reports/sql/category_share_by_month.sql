-- Each category's monthly totals, price and share of the month's units.
SELECT sale_year, sale_month, split_part(model_id, '-', 1) AS model_category,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       sum(revenue)::DOUBLE / nullif(sum(units_sold), 0) AS revenue_per_unit,
       sum(units_sold)::DOUBLE / nullif(sum(sum(units_sold)) OVER (PARTITION BY sale_year, sale_month), 0)
           AS unit_share
FROM source_cars
WHERE sale_year IS NOT NULL AND revenue IS NOT NULL AND units_sold IS NOT NULL AND sale_month BETWEEN 1 AND 12
GROUP BY sale_year, sale_month, model_category
