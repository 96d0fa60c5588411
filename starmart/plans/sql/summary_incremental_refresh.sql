-- The monthly totals per branch, computed in full.
SELECT branch_id, sale_year, sale_month, count(*) AS row_count,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       bool_or(delivery_no > 48) AS refreshed
FROM source_cars
GROUP BY ALL
