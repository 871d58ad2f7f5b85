SELECT nullif(regexp_extract(name, '([A-Za-z]+)\.', 1), '') AS title,
    count(*) FILTER (sex = 'female') AS women, count(*) FILTER (sex <> 'female') AS men,
    count(*) - count(age) AS missing_ages, avg(age) AS mean_age, avg(survived) AS survival_rate
FROM passengers_train
GROUP BY title
