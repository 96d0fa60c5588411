-- Totals per category and week, Monday to Sunday, of the rows with a calendar date.
WITH dated AS (
    SELECT *, CASE WHEN sale_year BETWEEN 1 AND 9999 THEN try(make_date(sale_year, sale_month, sale_day)) END
               AS sale_date
    FROM source_cars
)
SELECT sale_date - (isodow(sale_date) - 1)::INTEGER AS week_start,
       split_part(model_id, '-', 1) AS model_category, count(*) AS row_count,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM dated
WHERE sale_date IS NOT NULL
GROUP BY week_start, model_category
