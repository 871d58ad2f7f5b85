WITH policies AS (SELECT DISTINCT * FROM policies_train)
SELECT column_name,
    CASE
        WHEN regexp_matches(column_name, '_bin$|target') THEN 'binary'
        WHEN regexp_matches(column_name, '^ps_(reg_0[1-3]|car_1[2-5]|calc_0[1-3])$') THEN 'interval'
        ELSE 'ordinal' END AS level,
    count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS maximum
FROM policies UNPIVOT (value FOR column_name IN (COLUMNS('^ps_|target')))
WHERE NOT ends_with(column_name, '_cat')
GROUP BY column_name
