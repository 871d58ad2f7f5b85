WITH coded AS (
    SELECT passengerid, survived, pclass, sibsp, parch, (sex = 'female')::INT AS sex,
        len(list_filter([16, 32, 48, 64], lambda edge: edge < age)) AS age_band,
        len(list_filter([7.91, 14.454, 31]::DOUBLE[], lambda edge: edge < fare)) AS fare_band
    FROM passengers_train
), cells AS (
    FROM (SELECT *, (ntile(10) OVER (PARTITION BY survived ORDER BY passengerid) - 1)::INT AS fold FROM coded)
        UNPIVOT (x FOR feature IN (pclass, sibsp, parch, sex, age_band, fare_band))
), fitting AS (
    SELECT feature, x, survived AS label, unnest(list_filter(range(10), lambda other: other <> fold)) AS fold
    FROM cells
), smoothing AS (
    SELECT fold, 1e-9 * max(spread) AS added
    FROM (SELECT fold, var_pop(x) AS spread FROM fitting GROUP BY fold, feature)
    GROUP BY fold
), normals AS (
    SELECT fold, label, feature, count(*) AS n, avg(x) AS mean, var_pop(x) + any_value(added) AS spread
    FROM fitting JOIN smoothing USING (fold)
    GROUP BY fold, label, feature
), evidence AS (
    SELECT passengerid, survived, fold,
        sum((2 * label - 1) * (ln(n) / 6 - ln(spread) / 2 - pow(x - mean, 2) / (2 * spread))) AS log_odds
    FROM cells JOIN normals USING (fold, feature)
    GROUP BY ALL
)
SELECT passengerid, survived, fold, 1 / (1 + exp(least(-log_odds, 700))) AS probability,
    (log_odds > 0)::INT AS predicted
FROM evidence
