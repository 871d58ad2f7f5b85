SELECT pclass, sex, column_name,
    count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS maximum
FROM (SELECT pclass, sex, survived::DOUBLE AS survived, age, fare FROM passengers_train)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (survived, age, fare))
GROUP BY pclass, sex, column_name
