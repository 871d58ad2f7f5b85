WITH train AS (
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM members_train) UNPIVOT (train_distinct FOR column_name IN (COLUMNS(*)))
), test AS (
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM members_test) UNPIVOT (test_distinct FOR column_name IN (COLUMNS(*)))
), described AS (
    SELECT translate(variable_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name,
        string_agg(DISTINCT variable_description, '|' ORDER BY variable_description) AS texts
    FROM codebook
    GROUP BY ALL
)
SELECT column_name, train_distinct IS NOT NULL AS in_train, test_distinct IS NOT NULL AS in_test,
    train_distinct, test_distinct, coalesce(train_distinct = 2, false) AS two_valued,
    coalesce(1 IN (train_distinct, test_distinct), false) AND column_name <> 'target' AS dropped,
    coalesce(texts, '') AS description
FROM train FULL JOIN test USING (column_name) LEFT JOIN described USING (column_name)
