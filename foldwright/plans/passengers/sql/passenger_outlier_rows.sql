WITH extreme_values AS (
    SELECT passengerid, feature, quantile_cont(value, 0.25) OVER whole AS q1,
        quantile_cont(value, 0.75) OVER whole AS q3,
        coalesce(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1), false) AS extreme
    FROM passengers_train UNPIVOT INCLUDE NULLS (value FOR feature IN (age, sibsp, parch, fare))
    WINDOW whole AS (PARTITION BY feature)
)
SELECT passengerid,
    bool_or(extreme AND feature = 'age') AS age_extreme,
    bool_or(extreme AND feature = 'sibsp') AS sibsp_extreme,
    bool_or(extreme AND feature = 'parch') AS parch_extreme,
    bool_or(extreme AND feature = 'fare') AS fare_extreme,
    sum(extreme::INT)::INT AS extremes, extremes > 2 AS outlier
FROM extreme_values
GROUP BY passengerid
