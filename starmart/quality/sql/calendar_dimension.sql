-- Per date code, the calendar date with the most votes; the earliest on a tie.
WITH votes AS (
    SELECT date_id, count(*) AS sales,
           CASE WHEN sale_year BETWEEN 1 AND 9999 THEN try(make_date(sale_year, sale_month, sale_day)) END
               AS sale_date
    FROM source_cars
    WHERE date_id IS NOT NULL
    GROUP BY ALL
)
SELECT date_id,
       first(sale_date ORDER BY sales DESC, sale_date) FILTER (sale_date IS NOT NULL) AS calendar_date,
       coalesce(max(sales) FILTER (sale_date IS NOT NULL), 0) AS agreeing_rows,
       count(sale_date) AS distinct_dates,
       sum(sales)::BIGINT AS row_count
FROM votes
GROUP BY date_id
