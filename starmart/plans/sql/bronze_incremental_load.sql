-- The rows with a valid date code above the mark, and the greatest of these codes.
SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id, sale_day, sale_month, sale_year,
       branch_name, model_name, dealer_name, max(date_id) OVER () AS new_mark
FROM source_cars
WHERE regexp_full_match(date_id, 'DT[0-9]{5}') AND date_id > (SELECT coalesce(max(last_load), '') FROM load_mark)
