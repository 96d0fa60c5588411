-- Every source row with its category, and with units as text.
SELECT * EXCLUDE (delivery_no) REPLACE (units_sold::VARCHAR AS units_sold),
       split_part(model_id, '-', 1) AS model_category
FROM source_cars
