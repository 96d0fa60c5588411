-- Nulls, empty texts, distinct values, extremes and width of each business column.
WITH figures AS (
    SELECT {
        'null_count': count(*) - count(COLUMNS(*)),
        'empty_count': count(CASE WHEN COLUMNS(*)::VARCHAR = '' THEN 1 END),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'min_value': min(COLUMNS(*))::VARCHAR,
        'max_value': max(COLUMNS(*))::VARCHAR,
        'max_length': max(length(COLUMNS(*)::VARCHAR))::INTEGER
    } AS '\0'
    FROM (SELECT * EXCLUDE (delivery_no) FROM source_cars)
)
SELECT column_name, unnest(profile)
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME column_name VALUE profile)
