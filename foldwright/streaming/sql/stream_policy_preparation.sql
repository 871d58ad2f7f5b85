WITH policies AS (SELECT DISTINCT * FROM policies_train), levels AS (
    SELECT ps_car_11_cat, 1 / (1 + exp(-(count(*) - 100) / 10)) AS trust,
        (SELECT avg(target) FROM policies) * (1 - trust) + avg(target) * trust AS rate
    FROM policies
    GROUP BY ps_car_11_cat
)
SELECT id,
    coalesce(nullif(ps_reg_03, -1), (SELECT avg(nullif(ps_reg_03, -1)) FROM policies)) AS ps_reg_03,
    coalesce(nullif(ps_car_12, -1), (SELECT avg(nullif(ps_car_12, -1)) FROM policies)) AS ps_car_12,
    coalesce(nullif(ps_car_14, -1), (SELECT avg(nullif(ps_car_14, -1)) FROM policies)) AS ps_car_14,
    coalesce(nullif(ps_car_11, -1), (
        SELECT ps_car_11 FROM policies WHERE ps_car_11 <> -1 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS ps_car_11,
    coalesce(rate, (SELECT avg(target) FROM policies)) AS ps_car_11_cat_te
FROM policies_test LEFT JOIN levels USING (ps_car_11_cat)
