WITH stacked AS (
    SELECT 'train' AS split, * FROM passengers_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM passengers_test
), named AS (
    SELECT split, list_filter([
        CASE WHEN age IS NULL THEN 'age' END, CASE WHEN fare IS NULL THEN 'fare' END,
        CASE WHEN cabin IS NULL THEN 'cabin' END, CASE WHEN embarked IS NULL THEN 'embarked' END
    ], lambda x: x IS NOT NULL) AS gaps
    FROM stacked
)
SELECT split, coalesce(array_to_string(gaps, ','), '') AS pattern, len(gaps)::INT AS missing_columns, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM named
GROUP BY split, gaps
