-- Each dealer code with all codes that shared names lead to.
WITH RECURSIVE pairs AS (SELECT DISTINCT dealer_id, dealer_name FROM source_cars WHERE dealer_id IS NOT NULL),
edges AS (
    SELECT DISTINCT x.dealer_id AS a, y.dealer_id AS b
    FROM pairs x JOIN pairs y USING (dealer_name)
    WHERE trim(dealer_name, ' ') <> ''
),
reached(dealer_id, other) AS (
    SELECT dealer_id, dealer_id FROM pairs
    UNION
    SELECT reached.dealer_id, edges.b FROM reached JOIN edges ON edges.a = reached.other
)
SELECT dealer_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY dealer_id
