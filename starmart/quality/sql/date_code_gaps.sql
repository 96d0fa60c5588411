-- The runs of numbers that lie between two neighbouring valid date codes.
WITH days AS (
    SELECT DISTINCT try_cast(date_id[3:] AS INTEGER) AS day_no FROM source_cars
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
),
neighbours AS (SELECT day_no, lead(day_no) OVER (ORDER BY day_no) AS next_no FROM days)
SELECT printf('DT%05d', day_no + 1) AS first_missing,
       printf('DT%05d', next_no - 1) AS last_missing,
       next_no - day_no - 1 AS missing_codes
FROM neighbours
WHERE next_no > day_no + 1
