-- The totals of every layer after loading all rows with a valid date code, once for each run.
WITH dated AS (SELECT * FROM source_cars WHERE regexp_full_match(date_id, 'DT[0-9]{5}')),
layers AS (
    SELECT unnest(['bronze', 'silver']) AS layer, count(*) AS row_count, sum(revenue)::BIGINT AS revenue
    FROM dated
    UNION ALL
    SELECT 'dim_date', count(DISTINCT date_id), NULL FROM dated
    UNION ALL
    SELECT 'dim_model', count(DISTINCT model_id), NULL FROM dated
    UNION ALL
    SELECT 'dim_branch', count(DISTINCT branch_id), NULL FROM dated
    UNION ALL
    SELECT 'dim_dealer', count(DISTINCT dealer_id), NULL FROM dated
    UNION ALL
    SELECT 'fact', count(*), sum(revenue)::BIGINT
    FROM (SELECT sum(revenue) AS revenue FROM dated GROUP BY date_id, model_id, branch_id, dealer_id)
)
SELECT unnest([1, 2]) AS run_no, layer, row_count, revenue,
       (SELECT coalesce(max(date_id), '') FROM dated) AS mark
FROM layers
