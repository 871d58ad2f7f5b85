WITH cells AS (
    SELECT passengerid, survived, unnest(range(7)) AS place,
        unnest(['pclass', 'sex', 'age_band', 'parch', 'fare_band', 'embarked', 'family_size']) AS feature,
        unnest([
            pclass,
            (sex <> 'female')::INT,
            (age > 16)::INT + (age > 32)::INT + (age > 48)::INT + (age > 64)::INT,
            parch,
            (fare > 7.91)::INT + (fare > 14.454)::INT + (fare > 31)::INT,
            CASE embarked WHEN 'C' THEN 1 WHEN 'Q' THEN 2 ELSE 0 END,
            sibsp + parch + 1
        ]) AS value
    FROM passengers_train
)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS value_a, b.value AS value_b, a.survived,
    count(*) AS n
FROM cells a JOIN cells b ON a.passengerid = b.passengerid AND a.place <= b.place
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY ALL
