-- The sales priced over four times, or under a quarter of, the lower median of their model and year.
SELECT date_id, model_id, branch_id, dealer_id, sale_year, revenue, units_sold,
       revenue::DOUBLE / units_sold AS revenue_per_unit,
       quantile_disc(revenue::DOUBLE / units_sold, 0.5) OVER (PARTITION BY model_id, sale_year) AS median_price
FROM source_cars
WHERE model_id IS NOT NULL AND sale_year IS NOT NULL AND revenue > 0 AND units_sold > 0
QUALIFY revenue_per_unit > 4 * median_price OR revenue_per_unit < median_price / 4
