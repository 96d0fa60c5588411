-- Each branch and dealer with its stored name and the name of its latest sale.
WITH offered AS (
    SELECT 'branch' AS dimension, branch_id AS member_key, branch_name AS new_name, date_id FROM source_cars
    UNION ALL
    SELECT 'dealer', dealer_id, dealer_name, date_id FROM source_cars
),
latest AS (
    SELECT dimension, member_key, new_name, true AS in_source FROM offered
    WHERE member_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dimension, member_key
        ORDER BY CASE WHEN regexp_full_match(date_id, 'DT[0-9]{5}') THEN date_id END DESC NULLS LAST,
                 new_name DESC NULLS LAST
    ) = 1
),
stored AS (
    SELECT * FROM (
        SELECT 'branch' AS dimension, branch_id AS member_key, dim_branch_id AS stored_id, branch_name AS old_name
        FROM stored_branch
        UNION ALL
        SELECT 'dealer', dealer_id, dim_dealer_id, dealer_name FROM stored_dealer
    )
    WHERE member_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dimension, member_key ORDER BY stored_id) = 1
)
SELECT dimension, member_key, stored_id, old_name, new_name,
       CASE WHEN stored_id IS NULL THEN 'insert'
            WHEN in_source IS NULL THEN 'absent'
            WHEN old_name IS NOT DISTINCT FROM new_name THEN 'unchanged'
            ELSE 'update' END AS action
FROM latest FULL JOIN stored USING (dimension, member_key)
