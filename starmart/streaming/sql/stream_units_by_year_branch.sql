-- Units per year and branch name.
SELECT sale_year, branch_name, sum(units_sold)::BIGINT AS total_units
FROM source_cars
GROUP BY ALL
