-- The late rows by how many days their code lay behind the greatest code of all earlier deliveries.
WITH dated AS (
    SELECT delivery_no, revenue, try_cast(substr(date_id, 3) AS INT) AS day_no
    FROM source_cars
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
),
marks AS (
    SELECT delivery_no,
           max(max(day_no)) OVER (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_day
    FROM dated
    GROUP BY delivery_no
),
lags AS (
    SELECT mark_day - day_no AS days_behind, count(*) AS late_rows, coalesce(sum(revenue), 0)::BIGINT AS late_revenue
    FROM dated JOIN marks USING (delivery_no)
    WHERE day_no <= mark_day
    GROUP BY ALL
)
SELECT *, sum(late_rows) OVER (ORDER BY days_behind)::DOUBLE / sum(late_rows) OVER ()::DOUBLE AS cumulative_share
FROM lags
