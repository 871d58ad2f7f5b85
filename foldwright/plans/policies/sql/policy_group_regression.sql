WITH policies AS (SELECT DISTINCT * FROM policies_train), pairs AS (
    SELECT target,
        unnest(['ps_reg_02', 'ps_car_12', 'ps_car_12', 'ps_car_13']) AS x_column,
        unnest(['ps_reg_03', 'ps_car_13', 'ps_car_14', 'ps_car_15']) AS y_column,
        unnest([ps_reg_02, ps_car_12, ps_car_12, ps_car_13]) AS x,
        unnest([ps_reg_03, ps_car_13, ps_car_14, ps_car_15]) AS y
    FROM policies
), present AS (
    SELECT * REPLACE (if(x <> -1 AND y <> -1, x, NULL) AS x) FROM pairs
)
SELECT x_column, y_column, target, count(x) AS n,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM present
GROUP BY x_column, y_column, target
