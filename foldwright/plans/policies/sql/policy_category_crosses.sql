WITH policies AS (SELECT DISTINCT * FROM policies_train), stacked AS (
    SELECT 'train' AS split, * FROM policies
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM policies_test
), crossed AS (
    SELECT split, id, if(ps_reg_01 = -1, 'nan', ps_reg_01::VARCHAR::DECIMAL(18, 1)::VARCHAR) AS region,
        region || '_' || if(ps_car_02_cat = -1, 'nan', ps_car_02_cat::VARCHAR) AS cross_02,
        region || '_' || if(ps_car_04_cat = -1, 'nan', ps_car_04_cat::VARCHAR) AS cross_04
    FROM stacked
)
SELECT split, id, cross_02, (dense_rank() OVER (ORDER BY cross_02) - 1)::INT AS code_02,
    cross_04, (dense_rank() OVER (ORDER BY cross_04) - 1)::INT AS code_04
FROM crossed
