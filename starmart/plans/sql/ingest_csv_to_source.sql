-- The accepted lines of all delivered files, mapped by header name and typed.
WITH split AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(?s)(?:(?:"(?:[^"\\]|\\.)*"|[^",]*),)+') THEN [
               CASE WHEN f LIKE '"%' THEN regexp_replace(f[2:-3], '\\(["\\])', '\1', 'g') ELSE rtrim(f, ',') END
               FOR f IN regexp_extract_all(line_text || ',', '(?s)(?:"(?:[^"\\]|\\.)*"|[^",]*),')
           ] END AS fields
    FROM (
        SELECT * REPLACE (IF(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line_text)
        FROM csv_lines
    )
),
headers AS (
    SELECT file_name, names,
           [len([n FOR n IN names IF n = wanted]) FOR wanted IN [
               'branch_id', 'dealer_id', 'model_id', 'revenue', 'units_sold', 'date_id',
               'day', 'month', 'year', 'branchname', 'dealername', 'product_name'
           ]] AS found
    FROM (SELECT file_name, coalesce([lower(f) FOR f IN fields], []) AS names FROM split WHERE line_no = 1)
),
records AS (
    SELECT file_name,
           nullif(fields[list_position(names, 'branch_id')], '') AS branch_id,
           nullif(fields[list_position(names, 'dealer_id')], '') AS dealer_id,
           nullif(fields[list_position(names, 'model_id')], '') AS model_id,
           nullif(fields[list_position(names, 'revenue')], '') AS revenue,
           nullif(fields[list_position(names, 'units_sold')], '') AS units_sold,
           nullif(fields[list_position(names, 'date_id')], '') AS date_id,
           nullif(fields[list_position(names, 'day')], '') AS sale_day,
           nullif(fields[list_position(names, 'month')], '') AS sale_month,
           nullif(fields[list_position(names, 'year')], '') AS sale_year,
           nullif(fields[list_position(names, 'branchname')], '') AS branch_name,
           nullif(fields[list_position(names, 'product_name')], '') AS model_name,
           nullif(fields[list_position(names, 'dealername')], '') AS dealer_name
    FROM split JOIN headers USING (file_name)
    WHERE line_no <> 1 AND list_min(found) = 1 AND list_max(found) = 1 AND len(fields) = len(names)
),
ingested AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(revenue, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT) AS revenue,
        try_cast(regexp_extract(units_sold, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT) AS units_sold,
        try_cast(regexp_extract(sale_day, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS sale_day,
        try_cast(regexp_extract(sale_month, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS sale_month,
        try_cast(regexp_extract(sale_year, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS sale_year
    )
    FROM records
)
SELECT * EXCLUDE (file_name) FROM ingested
