WITH stacked AS (
    SELECT 'train' AS split, * FROM passengers_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM passengers_test
), counts AS (
    SELECT column_name, value, count(value) AS n
    FROM stacked UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, sex, ticket, cabin, embarked))
    GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS n, count(value) AS distinct_values,
    first(value ORDER BY counts.n DESC, value) AS top_value, nullif(max(counts.n), 0) AS top_count
FROM counts
GROUP BY column_name
