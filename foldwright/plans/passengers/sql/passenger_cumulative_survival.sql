WITH curve AS (
    SELECT threshold::INT AS threshold, count(age) AS n, coalesce(sum(survived), 0)::BIGINT AS survivors,
        avg(survived) AS rate
    FROM range(1, 80) AS thresholds(threshold) LEFT JOIN passengers_train ON age < threshold
    GROUP BY threshold
)
SELECT *, avg(rate) OVER () AS curve_mean, stddev_pop(rate) OVER () AS curve_std,
    min(rate) OVER () AS curve_min, max(rate) OVER () AS curve_max
FROM curve
