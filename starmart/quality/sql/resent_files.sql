-- Files compared by their header and the sorted list of their other lines.
WITH files AS (
    SELECT file_name,
           max(line_text) FILTER (line_no = 1) AS header,
           list(line_text ORDER BY line_text) FILTER (line_no <> 1) AS body,
           count(*) FILTER (line_no <> 1) AS data_lines
    FROM csv_lines
    GROUP BY file_name
)
SELECT file_name, data_lines,
       min(file_name) OVER same_content AS first_file,
       min(file_name) OVER same_content <> file_name AS is_resent
FROM files
WHERE data_lines > 0
WINDOW same_content AS (PARTITION BY header, body)
