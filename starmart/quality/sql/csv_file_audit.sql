-- Per file: whether its header fits, and its lines that do not fit the header.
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
checked AS (
    SELECT file_name, line_no, found, line_no <> 1 AND (len(fields) = len(names)) IS NOT TRUE AS malformed
    FROM split LEFT JOIN headers USING (file_name)
)
SELECT file_name,
       (list_min(found) = 1 AND list_max(found) = 1) IS TRUE AS header_ok,
       coalesce(len([n FOR n IN found IF n = 0]), 12)::INTEGER AS missing_fields,
       count(*) FILTER (line_no <> 1) AS data_lines,
       count(*) FILTER (malformed) AS malformed_lines,
       min(line_no) FILTER (malformed) AS first_malformed
FROM checked
GROUP BY file_name, found
