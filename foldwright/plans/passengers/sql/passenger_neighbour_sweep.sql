-- Brute force, for small tables only.
WITH coded AS (
    SELECT passengerid, survived, pclass, sibsp, parch, (sex = 'female')::INT AS sex,
        len(list_filter([16, 32, 48, 64], lambda edge: edge < age)) AS age_band,
        len(list_filter([7.91, 14.454, 31]::DOUBLE[], lambda edge: edge < fare)) AS fare_band
    FROM passengers_train
), points AS (
    SELECT *, (row_number() OVER (PARTITION BY survived ORDER BY passengerid) - 1) % 10 < 3 AS held_out FROM coded
), nearest AS (
    SELECT q.passengerid, q.survived AS truth, p.survived, row_number() OVER (
        PARTITION BY q.passengerid
        ORDER BY (q.pclass - p.pclass) ** 2 + (q.sibsp - p.sibsp) ** 2 + (q.parch - p.parch) ** 2
            + (q.sex - p.sex) ** 2 + (q.age_band - p.age_band) ** 2 + (q.fare_band - p.fare_band) ** 2, p.passengerid
    ) AS k
    FROM points q JOIN points p ON q.held_out AND NOT p.held_out
    QUALIFY k <= 10
), votes AS (
    SELECT k, truth, (2 * sum(survived) OVER (PARTITION BY passengerid ORDER BY k) > k)::INT AS predicted FROM nearest
), scores AS (
    SELECT k::INT AS k, count(*) AS n, count(*) FILTER (predicted = truth) AS correct FROM votes GROUP BY k
)
SELECT *, correct / n AS accuracy, row_number() OVER (ORDER BY correct DESC, k) = 1 AS best FROM scores
