-- The ten branches with the most units in each year, with their share of it.
SELECT sale_year,
       row_number() OVER (PARTITION BY sale_year ORDER BY sum(units_sold) DESC, branch_id)::INTEGER AS place,
       branch_id,
       sum(units_sold)::BIGINT AS total_units,
       sum(units_sold)::DOUBLE / nullif(sum(sum(units_sold)) OVER (PARTITION BY sale_year), 0) AS unit_share
FROM source_cars
WHERE sale_year IS NOT NULL AND branch_id IS NOT NULL AND units_sold IS NOT NULL
GROUP BY sale_year, branch_id
QUALIFY place <= 10
