WITH stacked AS (
    SELECT 'train' AS split, * FROM passengers_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM passengers_test
), boxed AS (
    SELECT sex, pclass, age, quantile_cont(age, 0.25) OVER box AS q25, quantile_cont(age, 0.5) OVER box AS q50,
        quantile_cont(age, 0.75) OVER box AS q75,
        age BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
    FROM stacked
    WHERE age IS NOT NULL
    WINDOW box AS (PARTITION BY sex, pclass)
)
SELECT sex, pclass, count(*) AS n, q25, q50, q75, min(age) FILTER (inside) AS whisker_lo,
    max(age) FILTER (inside) AS whisker_hi, count(*) FILTER (NOT inside) AS outliers
FROM boxed
GROUP BY ALL
