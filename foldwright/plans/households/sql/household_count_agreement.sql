WITH stacked AS (
    SELECT 'train' AS split, * FROM members_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM members_test
), compared AS (
    SELECT split, idhogar, unnest(['hogar_total', 'hhsize']) AS column_a, unnest(['r4t3', 'tamhog']) AS column_b,
        unnest([hogar_total = r4t3, hhsize = tamhog]) AS agrees
    FROM stacked
)
SELECT split, column_a, column_b, count(*) AS n, count(*) FILTER (agrees) AS agreeing, agreeing / n AS share,
    count(DISTINCT idhogar) FILTER (NOT agrees) AS households_differing
FROM compared
GROUP BY split, column_a, column_b
