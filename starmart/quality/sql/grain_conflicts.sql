-- The grains with at least two source rows.
SELECT date_id, model_id, branch_id, dealer_id, count(*) AS row_count,
       count(DISTINCT [revenue, units_sold]) AS measure_variants,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM source_cars
GROUP BY date_id, model_id, branch_id, dealer_id
HAVING count(*) > 1
