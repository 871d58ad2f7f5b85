WITH profiles AS (
    SELECT 'passengers_train' AS table_name, column_name, figures
    FROM (SELECT {'type': typeof(min(COLUMNS(*))), 'filled': count(COLUMNS(*)), 'n': count(*)} FROM passengers_train)
        UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'passengers_test' AS table_name, column_name, figures
    FROM (SELECT {'type': typeof(min(COLUMNS(*))), 'filled': count(COLUMNS(*)), 'n': count(*)} FROM passengers_test)
        UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'members_train' AS table_name, column_name, figures
    FROM (SELECT {'type': typeof(min(COLUMNS(*))), 'filled': count(COLUMNS(*)), 'n': count(*)} FROM members_train)
        UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'members_test' AS table_name, column_name, figures
    FROM (SELECT {'type': typeof(min(COLUMNS(*))), 'filled': count(COLUMNS(*)), 'n': count(*)} FROM members_test)
        UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    CASE figures.type WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'float' ELSE 'integer' END AS kind,
    figures.n AS n, figures.filled AS filled, n - filled AS missing, 100 * missing / nullif(n, 0) AS missing_percent,
    rank() OVER (PARTITION BY table_name ORDER BY missing DESC)::INT AS missing_rank
FROM profiles
