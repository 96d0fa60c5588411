-- Each distinct sale with its copies and the deliveries that brought the first and the last.
SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id, sale_day, sale_month, sale_year,
       branch_name, model_name, dealer_name,
       count(*) AS copies, min(delivery_no) AS first_delivery, max(delivery_no) AS last_delivery
FROM source_cars
GROUP BY ALL
