-- The source rows that break a rule, with all the rules that they break.
SELECT *, concat_ws(
    ',',
    CASE WHEN (branch_id <> '' AND dealer_id <> '' AND model_id <> '') IS NOT TRUE THEN 'missing_key' END,
    CASE WHEN regexp_full_match(date_id, 'DT[0-9]{5}') IS NOT TRUE THEN 'bad_date_id' END,
    CASE WHEN sale_year NOT BETWEEN 1 AND 9999 OR try(make_date(sale_year, sale_month, sale_day)) IS NULL
         THEN 'bad_calendar_date' END,
    CASE WHEN revenue IS NULL OR units_sold IS NULL THEN 'missing_measure' END,
    CASE WHEN units_sold = 0 THEN 'zero_units' END
) AS reasons
FROM source_cars
WHERE reasons <> ''
