-- Raw records renamed and typed, with the count of values that did not convert.
WITH typed AS (
    SELECT *,
           try_cast(regexp_extract(revenue, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT) AS typed_revenue,
           try_cast(regexp_extract(units_sold, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT) AS typed_units_sold,
           try_cast(regexp_extract(sale_day, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS typed_sale_day,
           try_cast(regexp_extract(sale_month, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS typed_sale_month,
           try_cast(regexp_extract(sale_year, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS typed_sale_year
    FROM raw_records
)
SELECT branch_id, dealer_id, model_id, typed_revenue AS revenue, typed_units_sold AS units_sold, date_id,
       typed_sale_day AS sale_day, typed_sale_month AS sale_month, typed_sale_year AS sale_year,
       branch_name, product_name AS model_name, dealer_name,
       (typed.revenue IS NOT NULL AND typed_revenue IS NULL)::INTEGER
       + (typed.units_sold IS NOT NULL AND typed_units_sold IS NULL)::INTEGER
       + (typed.sale_day IS NOT NULL AND typed_sale_day IS NULL)::INTEGER
       + (typed.sale_month IS NOT NULL AND typed_sale_month IS NULL)::INTEGER
       + (typed.sale_year IS NOT NULL AND typed_sale_year IS NULL)::INTEGER AS rejected_values
FROM typed
