-- Every stored row with a fresh branch_name, then the new keys numbered on from the greatest id.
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
SELECT s.branch_id,
       CASE WHEN m.branch_id IS NULL THEN s.branch_name ELSE m.branch_name END AS branch_name,
       s.dim_branch_id, s.dim_branch_id AS stored_id
FROM stored_branch s LEFT JOIN members m ON s.branch_id = m.branch_id
UNION ALL
SELECT branch_id, branch_name,
       (SELECT coalesce(max(dim_branch_id), 0) FROM stored_branch) + row_number() OVER (ORDER BY branch_id), NULL
FROM members ANTI JOIN stored_branch USING (branch_id)
