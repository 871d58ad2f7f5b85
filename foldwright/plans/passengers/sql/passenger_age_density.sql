WITH ages AS (
    SELECT feature, level, age AS observed FROM passengers_train UNPIVOT (level FOR feature IN (survived, pclass))
), shapes AS (
    SELECT feature, level, count(observed) AS n, stddev_samp(observed) * pow(n, -0.2) AS bandwidth,
        min(observed) - 3 * bandwidth AS low, max(observed) + 3 * bandwidth AS high
    FROM ages
    GROUP BY feature, level
    HAVING count(DISTINCT observed) > 1
), grid AS (
    SELECT *, low + point * (high - low) / 99 AS age FROM (SELECT *, unnest(range(100))::INT AS point FROM shapes)
)
SELECT feature, level, point, age,
    avg(exp(-pow((age - observed) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density, bandwidth, n
FROM grid JOIN ages USING (feature, level)
GROUP BY ALL
