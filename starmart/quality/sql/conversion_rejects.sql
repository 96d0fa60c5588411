-- The distinct values of the number columns that are no integers of their type.
WITH cells AS (
    SELECT column_name, raw_value, regexp_extract(raw_value, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS digits
    FROM raw_records
    UNPIVOT (raw_value FOR column_name IN (revenue, units_sold, sale_day, sale_month, sale_year))
)
SELECT column_name, raw_value,
       CASE WHEN digits = '' THEN 'not_an_integer' ELSE 'out_of_range' END AS reason,
       count(*) AS row_count
FROM cells
WHERE CASE WHEN column_name IN ('revenue', 'units_sold') THEN try_cast(digits AS BIGINT)
           ELSE try_cast(digits AS INTEGER) END IS NULL
GROUP BY column_name, raw_value, digits
