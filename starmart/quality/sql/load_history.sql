-- Per delivery: the greatest valid code before and after it, and its rows on either side of the first.
WITH coded AS (
    SELECT delivery_no, revenue, CASE WHEN regexp_full_match(date_id, 'DT[0-9]{5}') THEN date_id END AS code
    FROM source_cars
),
marks AS (
    SELECT delivery_no,
           coalesce(max(max(code)) OVER (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '')
               AS mark_before,
           coalesce(max(max(code)) OVER (ORDER BY delivery_no), '') AS mark_after
    FROM coded
    GROUP BY delivery_no
)
SELECT delivery_no, mark_before, mark_after,
       count(*) FILTER (code > mark_before) AS loaded_rows,
       count(*) FILTER (code <= mark_before) AS late_rows,
       count(*) FILTER (code IS NULL) AS invalid_rows,
       coalesce(sum(revenue) FILTER (code <= mark_before), 0)::BIGINT AS late_revenue
FROM coded JOIN marks USING (delivery_no)
GROUP BY delivery_no, mark_before, mark_after
