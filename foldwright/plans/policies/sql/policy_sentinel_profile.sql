WITH policies AS (SELECT DISTINCT * FROM policies_train)
SELECT column_name, count(*) FILTER (value = -1) AS missing, missing / count(*) AS share, share > 0.4 AS dropped
FROM policies UNPIVOT (value FOR column_name IN (COLUMNS('^ps_')))
GROUP BY column_name
HAVING missing > 0
