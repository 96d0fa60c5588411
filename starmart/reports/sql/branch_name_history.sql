-- Each run of equal names of a branch, in the order of the date codes.
WITH changes AS (
    SELECT branch_id, date_id, max(branch_name) AS name
    FROM source_cars
    WHERE branch_id IS NOT NULL AND branch_name IS NOT NULL AND regexp_full_match(date_id, 'DT[0-9]{5}')
    GROUP BY branch_id, date_id
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY branch_id ORDER BY date_id)
)
SELECT branch_id, (row_number() OVER in_order)::INTEGER AS version_no, name AS branch_name,
       date_id AS valid_from, lead(date_id) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY branch_id ORDER BY date_id)
