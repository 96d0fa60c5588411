-- Branches with positive revenue, ranked and classed by the share of those before them.
WITH ranked AS (
    SELECT branch_id, sum(revenue)::BIGINT AS revenue,
           row_number() OVER best_first AS place,
           sum(sum(revenue)) OVER best_first AS so_far,
           sum(sum(revenue)) OVER () AS total
    FROM source_cars
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
    HAVING sum(revenue) > 0
    WINDOW best_first AS (ORDER BY sum(revenue) DESC, branch_id)
)
SELECT branch_id, revenue, place, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
