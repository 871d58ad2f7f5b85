WITH policies AS (SELECT DISTINCT *, ((id % 5 + 5) % 5)::INT AS fold FROM policies_train), fitting AS (
    SELECT * REPLACE (unnest(list_filter(range(5), lambda other: other <> fold)) AS fold) FROM policies
), priors AS (
    SELECT fold, avg(target) AS overall FROM fitting GROUP BY fold
), levels AS (
    SELECT fold, name, level, avg(target) AS rate, 1 / (1 + exp(-(count(*) - 200) / 10)) AS trust
    FROM fitting UNPIVOT (level FOR name IN (COLUMNS('_cat$')))
    WHERE level <> -1
    GROUP BY fold, name, level
), cells AS (
    SELECT split, id, fold, name, level
    FROM (
        SELECT 'train' AS split, * FROM policies
        UNION ALL BY NAME
        SELECT 'test' AS split, *, unnest(range(5))::INT AS fold FROM policies_test
    ) UNPIVOT (level FOR name IN (COLUMNS('_cat$')))
), encoded AS (
    SELECT split, id, fold, name, coalesce(overall * (1 - trust) + rate * trust, overall) AS value
    FROM cells LEFT JOIN priors USING (fold) LEFT JOIN levels USING (fold, name, level)
)
SELECT * FROM encoded PIVOT (any_value(value) AS avg FOR name IN (
    'ps_ind_02_cat', 'ps_ind_04_cat', 'ps_ind_05_cat', 'ps_car_01_cat', 'ps_car_02_cat', 'ps_car_03_cat',
    'ps_car_04_cat', 'ps_car_05_cat', 'ps_car_06_cat', 'ps_car_07_cat', 'ps_car_08_cat', 'ps_car_09_cat',
    'ps_car_10_cat', 'ps_car_11_cat'
))
