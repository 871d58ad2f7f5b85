WITH extreme_values AS (
    SELECT passengerid, feature, quantile_cont(value, 0.25) OVER whole AS q1,
        quantile_cont(value, 0.75) OVER whole AS q3,
        coalesce(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1), false) AS extreme
    FROM passengers_train UNPIVOT INCLUDE NULLS (value FOR feature IN (age, sibsp, parch, fare))
    WINDOW whole AS (PARTITION BY feature)
), kept AS (
    SELECT 'train' AS split, * FROM passengers_train
    WHERE passengerid IN (SELECT passengerid FROM extreme_values GROUP BY passengerid HAVING sum(extreme::INT) <= 2)
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM passengers_test
), filled AS (
    SELECT * REPLACE (
            coalesce(age, median(age) OVER (PARTITION BY sibsp, parch, pclass), median(age) OVER ()) AS age,
            coalesce(fare, median(fare) OVER ()) AS fare
        ),
        trim(split_part(split_part(name, ',', 2), '.', 1), ' ') AS title,
        if(regexp_full_match(ticket, '[0-9]+'), 'X', split_part(trim(translate(ticket, './', ''), ' '), ' ', 1))
            AS prefix
    FROM kept
), coded AS (
    SELECT split, passengerid, (sex = 'female')::INT AS sex, age, sibsp, parch, if(fare > 0, ln(fare), 0) AS log_fare,
        sibsp + parch + 1 AS fsize, (fsize = 1)::INT AS single, (fsize = 2)::INT AS smallf,
        (fsize IN (3, 4))::INT AS medf, (fsize >= 5)::INT AS largef,
        [
            'Title_' || CASE
                WHEN title = 'Master' THEN 0
                WHEN title IN ('Miss', 'Ms', 'Mme', 'Mlle', 'Mrs') THEN 1
                WHEN title = 'Mr' THEN 2
                ELSE 3 END,
            'Em_' || coalesce(embarked, 'S'),
            'Cabin_' || coalesce(nullif(left(cabin, 1), ''), 'X'),
            'T_' || prefix,
            'Pc_' || pclass
        ] AS indicators
    FROM filled
)
SELECT *, (SELECT count(DISTINCT x) FROM (SELECT unnest(indicators) AS x FROM coded))::INT AS width FROM coded
