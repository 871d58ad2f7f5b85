WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM passengers_train)
        UNPIVOT (value FOR column_name IN (survived, pclass, sex, embarked, ticket))
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS place
FROM counts
