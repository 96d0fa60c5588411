-- The mark, the greatest codes, and the rows above, below and outside the order of valid codes.
WITH mark AS (SELECT coalesce(max(last_load), '') AS last_load FROM load_mark),
codes AS (SELECT date_id, CASE WHEN regexp_full_match(date_id, 'DT[0-9]{5}') THEN date_id END AS code FROM source_cars)
SELECT (SELECT last_load FROM mark) AS last_load,
       max(code) AS max_date,
       max(date_id) AS raw_max_date,
       count(*) FILTER (code > (SELECT last_load FROM mark)) AS rows_to_load,
       count(*) FILTER (code <= (SELECT last_load FROM mark)) AS rows_behind,
       count(*) FILTER (code IS NULL) AS rows_invalid
FROM codes
