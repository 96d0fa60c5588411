-- One member per branch_id, numbered from 1 in key order.
WITH members AS (
    SELECT branch_id, branch_name
    FROM source_cars
    WHERE branch_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY branch_id
        ORDER BY CASE WHEN regexp_full_match(date_id, 'DT[0-9]{5}') THEN date_id END DESC NULLS LAST,
                 branch_name DESC NULLS LAST
    ) = 1
)
SELECT branch_id, branch_name, row_number() OVER (ORDER BY branch_id) AS dim_branch_id
FROM members
