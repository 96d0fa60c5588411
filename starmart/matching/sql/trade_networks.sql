-- Each branch and dealer with the network that its sales connect it to.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT branch_id, dealer_id FROM source_cars WHERE branch_id <> '' AND dealer_id <> ''
),
edges AS (SELECT DISTINCT x.dealer_id AS a, y.dealer_id AS b FROM pairs x JOIN pairs y USING (branch_id)),
reached(dealer_id, other) AS (
    SELECT dealer_id, dealer_id FROM pairs
    UNION
    SELECT reached.dealer_id, edges.b FROM reached JOIN edges ON edges.a = reached.other
),
dealers AS (SELECT dealer_id, min(other) AS network FROM reached GROUP BY dealer_id),
members AS (
    SELECT 'dealer' AS member_type, dealer_id AS member_key, network FROM dealers
    UNION
    SELECT 'branch', branch_id, network FROM pairs JOIN dealers USING (dealer_id)
)
SELECT member_type, member_key,
       min(member_key) FILTER (member_type = 'branch') OVER same_network AS network_id,
       count(*) FILTER (member_type = 'branch') OVER same_network AS branches,
       count(*) FILTER (member_type = 'dealer') OVER same_network AS dealers
FROM members
WINDOW same_network AS (PARTITION BY network)
