WITH policies AS (SELECT DISTINCT * FROM policies_train), stacked AS (
    SELECT 'train' AS split, * FROM policies
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM policies_test
)
SELECT split, id, target,
    (COLUMNS('^ps_.*') - avg(COLUMNS('^ps_.*')) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS('^ps_.*')) FILTER (split = 'train') OVER (), 0), 1) AS '\0'
FROM stacked
