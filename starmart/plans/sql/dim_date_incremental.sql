-- Every stored row, then the new keys numbered on from the greatest id.
WITH members AS (
    SELECT DISTINCT date_id FROM source_cars WHERE date_id IS NOT NULL
)
SELECT s.date_id, s.dim_date_id, s.dim_date_id AS stored_id
FROM stored_date s
UNION ALL
SELECT date_id,
       (SELECT coalesce(max(dim_date_id), 0) FROM stored_date) + row_number() OVER (ORDER BY date_id), NULL
FROM members ANTI JOIN stored_date USING (date_id)
