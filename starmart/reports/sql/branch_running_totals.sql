-- Revenue per branch and calendar day, with year-to-date and trailing 30-day totals.
WITH daily AS (
    SELECT branch_id, coalesce(sum(revenue), 0)::BIGINT AS revenue,
           CASE WHEN sale_year BETWEEN 1 AND 9999 THEN try(make_date(sale_year, sale_month, sale_day)) END
               AS sale_date
    FROM source_cars
    GROUP BY ALL
)
SELECT branch_id, sale_date, revenue,
       sum(revenue) OVER (PARTITION BY branch_id, year(sale_date) ORDER BY sale_date)::BIGINT AS revenue_ytd,
       sum(revenue) OVER (
           PARTITION BY branch_id ORDER BY sale_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
       )::BIGINT AS revenue_30d
FROM daily
WHERE branch_id IS NOT NULL AND sale_date IS NOT NULL
