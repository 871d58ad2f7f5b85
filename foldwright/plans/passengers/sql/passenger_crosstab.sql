WITH known AS (
    SELECT embarked, pclass::VARCHAR AS pclass, sex, survived::VARCHAR AS survived, passengerid
    FROM passengers_train
    WHERE embarked IS NOT NULL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT {'sex': sex, 'survived': survived}) FROM known), recursive := true)
    FROM (SELECT DISTINCT embarked, pclass FROM known)
), cells AS (
    SELECT embarked, pclass, sex, survived, count(passengerid) AS n
    FROM grid LEFT JOIN known USING (embarked, pclass, sex, survived)
    GROUP BY ALL
)
SELECT 'cell' AS kind, * FROM cells
UNION ALL SELECT 'row_total', embarked, pclass, 'All', 'All', count(*) FROM known GROUP BY embarked, pclass
UNION ALL SELECT 'column_total', 'All', 'All', sex, survived, count(*) FROM known GROUP BY sex, survived
UNION ALL SELECT 'total', 'All', 'All', 'All', 'All', count(*) FROM known
