-- Brute force, for small tables only.
WITH stacked AS (
    SELECT 'train' AS split, * FROM passengers_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM passengers_test
), points AS (
    SELECT split, passengerid, survived, pclass, sibsp, parch, (sex = 'female')::INT AS sex,
        trunc(coalesce(age, (SELECT median(age) FROM passengers_train))) AS age,
        trunc(coalesce(fare, (SELECT median(fare) FROM passengers_train))) AS fare
    FROM stacked
), distances AS (
    SELECT q.passengerid, p.passengerid AS neighbour, p.survived,
        ((q.pclass - p.pclass) ** 2 + (q.sibsp - p.sibsp) ** 2 + (q.parch - p.parch) ** 2 + (q.sex - p.sex) ** 2
            + (q.age - p.age) ** 2 + (q.fare - p.fare) ** 2)::BIGINT AS distance
    FROM points q JOIN points p ON q.split = 'test' AND p.split = 'train'
    QUALIFY row_number() OVER (PARTITION BY q.passengerid ORDER BY distance, neighbour) <= 5
)
SELECT passengerid, sum(survived)::INT AS votes, (2 * votes > count(*))::INT AS predicted,
    first(neighbour ORDER BY distance, neighbour) AS nearest_id, max(distance) AS last_squared_distance
FROM distances
GROUP BY passengerid
