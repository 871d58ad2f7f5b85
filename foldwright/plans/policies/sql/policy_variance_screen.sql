WITH policies AS (SELECT DISTINCT * FROM policies_train), cells AS (
    SELECT id, name, value, list_position([
        'ps_reg_01', 'ps_reg_02', 'ps_reg_03', 'ps_car_12', 'ps_car_13', 'ps_car_14', 'ps_car_15', 'ps_calc_01',
        'ps_calc_02', 'ps_calc_03'
    ], name) AS interval_no
    FROM policies UNPIVOT (value FOR name IN (COLUMNS('^ps_')))
), levels AS (
    SELECT name, interval_no, value, count(*) AS n FROM cells GROUP BY ALL
), fills AS (
    SELECT name, if(interval_no IS NULL, first(value ORDER BY n DESC, value), sum(n * value) / sum(n)) AS fill
    FROM levels
    WHERE value <> -1 AND regexp_matches(name, '[0-9]$')
    GROUP BY name, interval_no
), filled AS (
    SELECT id, name, interval_no, if(value = -1, coalesce(fill, -1), value) AS value
    FROM cells LEFT JOIN fills USING (name)
    WHERE NOT ends_with(name, '_cat')
), indicators AS (
    SELECT name || '_' || value::INT AS feature, n / sum(n) OVER (PARTITION BY name) AS share
    FROM levels
    WHERE ends_with(name, '_cat') AND name NOT IN ('ps_car_03_cat', 'ps_car_05_cat', 'ps_car_11_cat')
    QUALIFY value > min(value) OVER (PARTITION BY name)
), variances AS (
    SELECT name AS feature, var_pop(value) AS variance FROM filled GROUP BY name
    UNION ALL
    SELECT a.name || '_x_' || b.name, var_pop(a.value * b.value)
    FROM filled a JOIN filled b ON a.id = b.id AND a.interval_no <= b.interval_no
    GROUP BY a.name, b.name
    UNION ALL
    SELECT feature, share * (1 - share) FROM indicators
)
SELECT *, variance <= 0.01 AS too_low FROM variances
