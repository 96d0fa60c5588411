-- Per delivery: the run that finds it, its rows, its categories and its rows with a unit price.
SELECT delivery_no,
       CASE WHEN delivery_no <= 48 AND delivery_no <> 40 THEN 1 ELSE 2 END AS run_no,
       count(*) AS row_count,
       count(DISTINCT split_part(model_id, '-', 1)) AS categories,
       count(revenue::DOUBLE / nullif(units_sold, 0)) AS priced_rows
FROM source_cars
GROUP BY delivery_no
