-- The rows that two undisturbed runs would load, summed and counted per grain.
WITH dated AS (SELECT * FROM source_cars WHERE regexp_full_match(date_id, 'DT[0-9]{5}'))
SELECT date_id, model_id, branch_id, dealer_id,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold, count(*) AS silver_rows
FROM dated
WHERE delivery_no <= 48 OR date_id > (SELECT coalesce(max(date_id), '') FROM dated WHERE delivery_no <= 48)
GROUP BY ALL
