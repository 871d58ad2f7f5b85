WITH shapes AS (
    SELECT pclass, survived, count(age) AS n, stddev_samp(age) * pow(n, -0.2) AS h,
        min(age) - 2 * h AS low, max(age) + 2 * h AS high,
        quantile_cont(age, 0.25) AS q25, quantile_cont(age, 0.5) AS q50, quantile_cont(age, 0.75) AS q75
    FROM passengers_train
    GROUP BY pclass, survived
    HAVING count(DISTINCT age) > 1
), grid AS (
    SELECT *, low + point * (high - low) / 99 AS x FROM (SELECT *, unnest(range(100))::INT AS point FROM shapes)
), curves AS (
    SELECT pclass, survived, point, x, n, q25, q50, q75,
        avg(exp(-pow((x - age) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN passengers_train USING (pclass, survived)
    GROUP BY ALL
)
SELECT pclass, survived, point, x AS age, density,
    density / max(density) OVER (PARTITION BY pclass, survived) * n / max(n) OVER (PARTITION BY pclass) AS width,
    n, q25, q50, q75
FROM curves
