WITH policies AS (SELECT DISTINCT * FROM policies_train), cells AS (
    SELECT id, name, nullif(value, -1) AS value,
        if(regexp_matches(name, '^ps_(reg_0[1-3]|car_1[2-5]|calc_0[1-3])$'), 'interval', 'ordinal') AS level
    FROM policies UNPIVOT (value FOR name IN (COLUMNS('^ps_.*[0-9]$')))
)
SELECT level, a.name AS column_a, b.name AS column_b, count(a.value * b.value) AS n,
    nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (id, level)
GROUP BY level, a.name, b.name
