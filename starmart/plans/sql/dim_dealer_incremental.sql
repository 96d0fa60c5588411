-- Every stored row with a fresh dealer_name, then the new keys numbered on from the greatest id.
WITH members AS (
    SELECT dealer_id, dealer_name
    FROM source_cars
    WHERE dealer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id
        ORDER BY CASE WHEN regexp_full_match(date_id, 'DT[0-9]{5}') THEN date_id END DESC NULLS LAST,
                 dealer_name DESC NULLS LAST
    ) = 1
)
SELECT s.dealer_id,
       CASE WHEN m.dealer_id IS NULL THEN s.dealer_name ELSE m.dealer_name END AS dealer_name,
       s.dim_dealer_id, s.dim_dealer_id AS stored_id
FROM stored_dealer s LEFT JOIN members m ON s.dealer_id = m.dealer_id
UNION ALL
SELECT dealer_id, dealer_name,
       (SELECT coalesce(max(dim_dealer_id), 0) FROM stored_dealer) + row_number() OVER (ORDER BY dealer_id), NULL
FROM members ANTI JOIN stored_dealer USING (dealer_id)
