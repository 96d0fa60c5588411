-- All rows with a valid date code, summed per grain.
SELECT date_id, model_id, branch_id, dealer_id,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       sum(revenue)::DOUBLE / nullif(sum(units_sold), 0) AS revenue_per_unit
FROM source_cars
WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
GROUP BY date_id, model_id, branch_id, dealer_id
