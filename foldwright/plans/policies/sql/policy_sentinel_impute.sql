WITH policies AS (SELECT DISTINCT * FROM policies_train), stacked AS (
    SELECT 'train' AS split, * FROM policies
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM policies_test
)
SELECT split, id,
    coalesce(nullif(ps_reg_03, -1), (SELECT avg(nullif(ps_reg_03, -1)) FROM policies)) AS ps_reg_03,
    coalesce(nullif(ps_car_12, -1), (SELECT avg(nullif(ps_car_12, -1)) FROM policies)) AS ps_car_12,
    coalesce(nullif(ps_car_14, -1), (SELECT avg(nullif(ps_car_14, -1)) FROM policies)) AS ps_car_14,
    coalesce(nullif(ps_car_11, -1), (
        SELECT ps_car_11 FROM policies WHERE ps_car_11 <> -1 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS ps_car_11,
    len(list_filter([s.ps_reg_03, s.ps_car_12, s.ps_car_14, s.ps_car_11], lambda x: x = -1))::INT AS replaced
FROM stacked s
