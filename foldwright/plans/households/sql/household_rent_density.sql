WITH shapes AS (
    SELECT tipovivi3, count(v2a1) AS n, stddev_samp(v2a1) * pow(n, -0.2) AS bandwidth,
        min(v2a1) - 3 * bandwidth AS low, max(v2a1) + 3 * bandwidth AS high
    FROM members_train
    GROUP BY tipovivi3
    HAVING count(DISTINCT v2a1) > 1
), grid AS (
    SELECT *, low + point * (high - low) / 99 AS rent FROM (SELECT *, unnest(range(100))::INT AS point FROM shapes)
)
SELECT tipovivi3, point, rent,
    avg(exp(-pow((rent - v2a1) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density, bandwidth, n
FROM grid JOIN members_train USING (tipovivi3)
GROUP BY ALL
