WITH stacked AS (
    SELECT 'train' AS split, * FROM passengers_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM passengers_test
), titled AS (
    SELECT *, nullif(regexp_extract(name, '([A-Za-z]+)\.', 1), '') AS title FROM stacked
), by_title AS (
    SELECT title, avg(age) AS typical FROM titled WHERE split = 'train' GROUP BY title
)
SELECT split, passengerid,
    coalesce(age, typical, (SELECT avg(age) FROM passengers_train)) AS age,
    coalesce(fare, (SELECT avg(fare) FROM passengers_train)) AS fare_by_mean,
    coalesce(fare, (SELECT median(fare) FROM passengers_train)) AS fare_by_median,
    coalesce(embarked, (
        SELECT embarked FROM passengers_train GROUP BY embarked ORDER BY count(embarked) DESC, embarked LIMIT 1
    )) AS embarked
FROM titled LEFT JOIN by_title USING (title)
