WITH edges AS (
    SELECT 'fare' AS feature, unnest(quantile_cont(fare, [0, 0.25, 0.5, 0.75, 1])) AS lo FROM passengers_train
    UNION
    SELECT 'age', if(step = 5, high, low + step * ((high - low) / 5))
    FROM (SELECT min(age) AS low, max(age) AS high, unnest(range(6)) AS step FROM passengers_train)
), bins AS (
    SELECT feature, (row_number() OVER rising - 1)::INT AS bin, lo, lead(lo) OVER rising AS hi
    FROM edges
    WINDOW rising AS (PARTITION BY feature ORDER BY lo)
    QUALIFY hi IS NOT NULL
), cells AS (
    SELECT feature, value, survived FROM passengers_train UNPIVOT (value FOR feature IN (age, fare))
)
SELECT b.feature, bin, lo, hi, count(value) AS n, avg(survived) AS survival_rate
FROM bins b LEFT JOIN cells c ON c.feature = b.feature AND value <= hi AND (value > lo OR bin = 0)
GROUP BY ALL
