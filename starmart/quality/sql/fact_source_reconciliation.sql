-- The totals of source and stored fact per date code and dealer.
WITH s AS (
    SELECT date_id, dealer_id, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(units_sold), 0) AS units
    FROM source_cars
    GROUP BY ALL
),
f AS (
    SELECT date_id, dealer_id, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(units_sold), 0) AS units
    FROM stored_fact
    LEFT JOIN stored_date USING (dim_date_id)
    LEFT JOIN stored_dealer USING (dim_dealer_id)
    GROUP BY ALL
)
SELECT coalesce(s.date_id, f.date_id) AS date_id, coalesce(s.dealer_id, f.dealer_id) AS dealer_id,
       coalesce(s.revenue, 0)::BIGINT AS source_revenue, coalesce(s.units, 0)::BIGINT AS source_units,
       coalesce(f.revenue, 0)::BIGINT AS fact_revenue, coalesce(f.units, 0)::BIGINT AS fact_units,
       CASE WHEN f.revenue IS NULL THEN 'source_only'
            WHEN s.revenue IS NULL THEN 'fact_only'
            WHEN s.revenue = f.revenue AND s.units = f.units THEN 'equal'
            ELSE 'different' END AS status
FROM s FULL JOIN f
   ON s.date_id IS NOT DISTINCT FROM f.date_id
  AND s.dealer_id IS NOT DISTINCT FROM f.dealer_id
