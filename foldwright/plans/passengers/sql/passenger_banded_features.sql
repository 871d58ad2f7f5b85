WITH titled AS (
    SELECT *, regexp_extract(name, '([A-Za-z]+)\.', 1) AS title, CASE
        WHEN title IN ('Mr', 'Dr', 'Major', 'Capt', 'Sir', 'Don') THEN 0
        WHEN title IN ('Mrs', 'Lady', 'Countess') THEN 1
        WHEN title IN ('Miss', 'Mlle', 'Mme', 'Ms') THEN 2
        WHEN title = 'Master' THEN 3
        ELSE 4 END AS initial,
        coalesce(age, [33, 36, 22, 5, 46][initial + 1]) AS filled_age
    FROM passengers_train
)
SELECT passengerid, survived, pclass, (sex = 'female')::INT AS sex, sibsp, parch,
    CASE embarked WHEN 'C' THEN 1 WHEN 'Q' THEN 2 ELSE 0 END AS embarked, initial,
    len(list_filter([16, 32, 48, 64], lambda edge: edge < filled_age))::INT AS age_band,
    sibsp + parch AS family_size, (sibsp + parch = 0)::INT AS alone,
    len(list_filter([7.91, 14.454, 31]::DOUBLE[], lambda edge: edge < fare))::INT AS fare_cat
FROM titled
