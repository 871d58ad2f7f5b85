SELECT passengerid, survived,
    (ntile(10) OVER (ORDER BY passengerid) - 1)::INT AS fold,
    (ntile(10) OVER (PARTITION BY survived ORDER BY passengerid) - 1)::INT AS stratified_fold
FROM passengers_train
