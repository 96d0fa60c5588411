-- One member per date_id, numbered from 1 in key order.
WITH members AS (
    SELECT DISTINCT date_id FROM source_cars WHERE date_id IS NOT NULL
)
SELECT date_id, row_number() OVER (ORDER BY date_id) AS dim_date_id
FROM members
