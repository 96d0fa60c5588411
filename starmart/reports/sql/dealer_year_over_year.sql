-- Revenue per dealer and year, against the year just before.
WITH yearly AS (
    SELECT dealer_id, sale_year, sum(revenue)::BIGINT AS revenue
    FROM source_cars
    WHERE dealer_id IS NOT NULL AND sale_year IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL
)
SELECT y.dealer_id, y.sale_year, y.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue > 0 THEN (y.revenue - p.revenue)::DOUBLE / p.revenue END AS growth
FROM yearly y
LEFT JOIN yearly p ON p.dealer_id = y.dealer_id AND p.sale_year = y.sale_year::BIGINT - 1
