-- The grains of a run at delivery 48 and one at delivery 49, as if no run had come between them.
WITH dated AS (SELECT * FROM source_cars WHERE regexp_full_match(date_id, 'DT[0-9]{5}') AND delivery_no <= 49),
loaded AS (
    SELECT * FROM dated
    WHERE delivery_no <= 48 OR date_id > (SELECT coalesce(max(date_id), '') FROM dated WHERE delivery_no <= 48)
),
branch_names AS (
    SELECT branch_id, branch_name FROM loaded
    QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY date_id DESC, branch_name DESC NULLS LAST) = 1
),
dealer_names AS (
    SELECT dealer_id, dealer_name FROM loaded
    QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY date_id DESC, dealer_name DESC NULLS LAST) = 1
),
grains AS (
    SELECT date_id, model_id, branch_id, dealer_id,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold, count(*) AS silver_rows
    FROM loaded
    GROUP BY ALL
)
SELECT date_id, model_id, branch_id, branch_names.branch_name, dealer_id, dealer_names.dealer_name,
       revenue, units_sold, silver_rows
FROM grains
LEFT JOIN branch_names USING (branch_id)
LEFT JOIN dealer_names USING (dealer_id)
