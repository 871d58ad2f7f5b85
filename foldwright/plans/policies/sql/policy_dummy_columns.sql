WITH policies AS (SELECT DISTINCT * FROM policies_train), stacked AS (
    SELECT 'train' AS split, * FROM policies
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM policies_test
), cells AS (
    SELECT split, id, unnest(range(11)) AS place, unnest([
        ps_ind_02_cat, ps_ind_04_cat, ps_ind_05_cat, ps_car_01_cat, ps_car_02_cat, ps_car_04_cat, ps_car_06_cat,
        ps_car_07_cat, ps_car_08_cat, ps_car_09_cat, ps_car_10_cat
    ]) AS level
    FROM stacked
), vocabulary AS (
    SELECT place, level, (row_number() OVER (ORDER BY place, level) - 1)::INT AS number
    FROM (
        SELECT DISTINCT place, level FROM cells WHERE split = 'train'
        QUALIFY level > min(level) OVER (PARTITION BY place)
    )
)
SELECT split, id, coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS active,
    (SELECT count(*) FROM vocabulary)::INT AS width
FROM cells LEFT JOIN vocabulary USING (place, level)
GROUP BY split, id
