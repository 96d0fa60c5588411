-- Each row without a valid code, with the code that its spelling or its calendar date points to.
WITH dated AS (
    SELECT *, coalesce(regexp_full_match(date_id, 'DT[0-9]{5}'), false) AS is_valid,
           CASE WHEN sale_year BETWEEN 1 AND 9999 THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM source_cars
),
usual AS (
    SELECT sale_date, substr(date_id, 3) AS digits
    FROM dated
    WHERE is_valid AND sale_date IS NOT NULL
    GROUP BY sale_date, date_id
    QUALIFY row_number() OVER (PARTITION BY sale_date ORDER BY count(*) DESC, date_id) = 1
),
clues AS (
    SELECT *, try_cast(digits AS INT) AS calendar_day,
           try_cast(regexp_extract(date_id, '^\s*(?:[Dd][Tt])?0*([0-9]{1,5})\s*$', 1) AS INT) AS spelled_day
    FROM dated LEFT JOIN usual USING (sale_date)
    WHERE NOT is_valid
),
judged AS (
    SELECT *, CASE WHEN abs(spelled_day - calendar_day) <= 14 THEN 'both'
                   WHEN calendar_day IS NOT NULL THEN 'calendar'
                   WHEN spelled_day IS NOT NULL THEN 'spelling' END AS evidence
    FROM clues
)
SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id, sale_day, sale_month, sale_year,
       branch_name, model_name, dealer_name,
       'DT' || lpad(CASE WHEN evidence = 'calendar' THEN calendar_day ELSE spelled_day END::VARCHAR, 5, '0')
           AS proposed_date_id,
       evidence
FROM judged
