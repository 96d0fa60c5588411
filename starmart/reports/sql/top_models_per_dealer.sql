-- Each dealer's three models with the highest revenue.
SELECT dealer_id,
       row_number() OVER (PARTITION BY dealer_id ORDER BY sum(revenue) DESC, model_id)::INTEGER AS place,
       model_id, sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM source_cars
WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL AND revenue IS NOT NULL
GROUP BY dealer_id, model_id
QUALIFY place <= 3
