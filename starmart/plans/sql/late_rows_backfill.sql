-- The grains with rows that came after delivery 48 at or below its mark, before and after.
WITH dated AS (SELECT * FROM source_cars WHERE regexp_full_match(date_id, 'DT[0-9]{5}'))
SELECT date_id, model_id, branch_id, dealer_id,
       count(*) FILTER (delivery_no > 48) AS late_rows,
       (sum(revenue) FILTER (delivery_no <= 48))::BIGINT AS revenue_before,
       (sum(units_sold) FILTER (delivery_no <= 48))::BIGINT AS units_before,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM dated
WHERE date_id <= (SELECT coalesce(max(date_id), '') FROM dated WHERE delivery_no <= 48)
GROUP BY date_id, model_id, branch_id, dealer_id
HAVING late_rows > 0
