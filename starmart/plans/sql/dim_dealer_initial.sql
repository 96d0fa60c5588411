-- One member per dealer_id, numbered from 1 in key order.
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
SELECT dealer_id, dealer_name, row_number() OVER (ORDER BY dealer_id) AS dim_dealer_id
FROM members
