-- Normalised names that become equal when a code point is dropped from the longer, or from both.
WITH names AS (
    SELECT trim(regexp_replace(lower(dealer_name), '[\s\v]+', ' ', 'g'), ' ') AS name, count(*) AS sales
    FROM source_cars
    GROUP BY name
    HAVING name <> ''
),
shortened AS (
    SELECT name, dropped, md5(substr(name, 1, dropped - 1) || substr(name, dropped + 1)) AS form
    FROM (SELECT name, unnest(range(1, length(name) + 1)) AS dropped FROM names)
),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b
    FROM shortened a JOIN shortened b USING (form, dropped)
    WHERE a.name < b.name
    UNION
    SELECT least(a.name, b.name), greatest(a.name, b.name)
    FROM shortened a JOIN names b ON a.form = md5(b.name)
)
SELECT name_a, name_b, a.sales AS rows_a, b.sales AS rows_b
FROM pairs JOIN names a ON a.name = name_a JOIN names b ON b.name = name_b
