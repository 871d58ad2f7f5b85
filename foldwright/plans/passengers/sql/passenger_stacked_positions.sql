WITH stacked AS (
    SELECT 'train' AS split, * FROM passengers_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM passengers_test
), numbered AS (
    SELECT split, passengerid, survived, fare, row_number() OVER (ORDER BY split = 'test', passengerid) - 1 AS row_no
    FROM stacked
)
SELECT *, row_number() OVER (ORDER BY fare DESC NULLS LAST, row_no) - 1 AS fare_row_no,
    row_no < 5 AS in_head, row_no >= count(*) OVER () - 5 AS in_tail
FROM numbered
