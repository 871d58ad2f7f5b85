WITH policies AS (SELECT DISTINCT * FROM policies_train), rates AS (
    SELECT column_name, level, count(*) AS n, sum(target)::BIGINT AS claims, claims / n AS rate
    FROM policies UNPIVOT (level FOR column_name IN (COLUMNS('_cat$')))
    GROUP BY column_name, level
)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rate DESC, level)::INT AS place FROM rates
