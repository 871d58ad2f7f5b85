WITH stacked AS (
    SELECT 'train' AS split, * FROM passengers_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM passengers_test
), medians AS (
    SELECT *, median(age) OVER (PARTITION BY sibsp, parch, pclass) AS of_group, median(age) OVER () AS of_all
    FROM stacked
)
SELECT split, passengerid, coalesce(age, of_group, of_all) AS age,
    CASE WHEN medians.age IS NOT NULL THEN 'observed' WHEN of_group IS NOT NULL THEN 'group' ELSE 'overall' END
        AS source
FROM medians
