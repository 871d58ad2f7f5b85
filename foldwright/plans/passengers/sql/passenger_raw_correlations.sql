WITH titled AS (
    SELECT *, regexp_extract(name, '([A-Za-z]+)\.', 1) AS title FROM passengers_train
), numbers AS (
    SELECT [passengerid, survived, pclass, age, sibsp, parch, fare, coalesce(age, CASE
        WHEN title IN ('Mr', 'Dr', 'Major', 'Capt', 'Sir', 'Don') THEN 33
        WHEN title IN ('Mrs', 'Lady', 'Countess') THEN 36
        WHEN title IN ('Miss', 'Mlle', 'Mme', 'Ms') THEN 22
        WHEN title = 'Master' THEN 5
        ELSE 46 END)]::DOUBLE[] AS x
    FROM titled
), names AS (
    SELECT unnest(['passengerid', 'survived', 'pclass', 'age', 'sibsp', 'parch', 'fare', 'age_filled']) AS name,
        unnest(range(1, 9)) AS place
)
SELECT a.name AS column_a, b.name AS column_b, count(x[a.place] + x[b.place]) AS n,
    nullif(corr(x[a.place], x[b.place]), 'nan'::DOUBLE) AS correlation
FROM numbers, names a, names b
GROUP BY a.name, b.name
