WITH policies AS (SELECT DISTINCT * FROM policies_train), observed AS (
    SELECT id, nullif(COLUMNS('^ps_(reg_0[1-3]|car_1[2-5]|calc_0[1-3])$'), -1) AS '\0' FROM policies
), filled AS (
    SELECT id, coalesce(COLUMNS('^ps_.*'), avg(COLUMNS('^ps_.*')) OVER ()) AS '\0' FROM observed
)
SELECT * EXCLUDE (x),
    flatten(list_transform(range(1, 11), lambda a: list_transform(range(a, 11), lambda b: x[a] * x[b]))) AS products
FROM (SELECT *, list_value(*COLUMNS('^ps_')) AS x FROM filled)
