-- Each distinct sale once.
SELECT DISTINCT branch_id, dealer_id, model_id, revenue, units_sold, date_id, sale_day, sale_month, sale_year,
       branch_name, model_name, dealer_name
FROM source_cars
