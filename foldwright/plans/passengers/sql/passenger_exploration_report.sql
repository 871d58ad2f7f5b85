WITH stacked AS (
    SELECT 'train' AS split, * FROM passengers_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM passengers_test
), texts AS (
    SELECT split, item, level, outcome
    FROM (SELECT COLUMNS(*)::VARCHAR, (sibsp + parch + 1)::VARCHAR AS family_size, survived AS outcome FROM stacked)
        UNPIVOT INCLUDE NULLS (level FOR item IN (COLUMNS(* EXCLUDE (split, outcome))))
), summaries AS (
    SELECT split, item, count(x)::DOUBLE AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
    FROM stacked UNPIVOT INCLUDE NULLS (x FOR item IN (pclass, age, sibsp, parch, fare))
    GROUP BY split, item
), rates AS (
    SELECT item, level, count(*) AS n, avg(outcome) AS rate
    FROM texts
    WHERE split = 'train' AND item IN ('pclass', 'sex', 'embarked', 'family_size') AND level IS NOT NULL
    GROUP BY item, level
    UNION ALL SELECT 'all', 'all', count(*), avg(survived) FROM passengers_train
)
SELECT split, 'missing' AS section, item, 'percent' AS level, 100 * avg((texts.level IS NULL)::INT) AS value
FROM texts
WHERE item <> 'family_size' AND (split = 'train' OR item <> 'survived')
GROUP BY split, item
UNION ALL
SELECT split, 'summary', item, level, value
FROM summaries UNPIVOT INCLUDE NULLS (value FOR level IN (COLUMNS(* EXCLUDE (split, item))))
UNION ALL SELECT 'train', 'passengers', item, level, n FROM rates
UNION ALL SELECT 'train', 'survival_rate', item, level, rate FROM rates
UNION ALL SELECT 'train', 'skewness', 'fare', 'raw', skewness(fare) FROM passengers_train
UNION ALL SELECT 'train', 'skewness', 'fare', 'log', skewness(if(fare > 0, ln(fare), 0)) FROM passengers_train
