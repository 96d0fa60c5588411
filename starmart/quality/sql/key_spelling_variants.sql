-- Each key that is not the most used among those equal to it apart from case and surrounding white space.
WITH spellings AS (
    SELECT dimension, member_key, count(*) AS row_count, sum(revenue)::BIGINT AS revenue
    FROM (
        SELECT 'model' AS dimension, model_id AS member_key, revenue FROM source_cars
        UNION ALL SELECT 'branch', branch_id, revenue FROM source_cars
        UNION ALL SELECT 'dealer', dealer_id, revenue FROM source_cars
    )
    WHERE member_key IS NOT NULL
    GROUP BY ALL
)
SELECT dimension, member_key,
       first_value(member_key) OVER (
           PARTITION BY dimension, upper(regexp_replace(member_key, '^\s+|\s+$', '', 'g'))
           ORDER BY row_count DESC, member_key
       ) AS usual_key,
       row_count, revenue
FROM spellings
QUALIFY member_key <> usual_key
