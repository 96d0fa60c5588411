-- Active branches per first month of sales and months since.
WITH active AS (
    SELECT DISTINCT branch_id, sale_year::BIGINT * 12 + sale_month - 1 AS month_no
    FROM source_cars
    WHERE branch_id IS NOT NULL AND sale_year BETWEEN 1 AND 9999 AND sale_month BETWEEN 1 AND 12
),
starts AS (SELECT branch_id, min(month_no) AS cohort FROM active GROUP BY branch_id),
sizes AS (SELECT cohort, count(*) AS branches FROM starts GROUP BY cohort)
SELECT (cohort // 12)::INTEGER AS cohort_year, (cohort % 12 + 1)::INTEGER AS cohort_month,
       (month_no - cohort)::INTEGER AS months_since,
       count(*) AS active_branches, count(*)::DOUBLE / branches AS retention
FROM active JOIN starts USING (branch_id) JOIN sizes USING (cohort)
GROUP BY cohort, month_no, branches
