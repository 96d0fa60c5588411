-- Units per year and branch name, the best sellers of each year first.
SELECT sale_year, branch_name, sum(units_sold)::BIGINT AS total_units
FROM source_cars
GROUP BY ALL
ORDER BY sale_year NULLS FIRST, total_units DESC NULLS LAST, branch_name NULLS FIRST
