WITH described AS (
    SELECT column_name,
        CASE WHEN column_name IN ('id', 'target') THEN column_name ELSE 'input' END AS role,
        CASE
            WHEN column_name = 'target' OR contains(column_name, 'bin') THEN 'binary'
            WHEN column_name = 'id' OR contains(column_name, 'cat') THEN 'nominal'
            WHEN figures.type = 'DOUBLE' THEN 'interval'
            ELSE 'ordinal' END AS level,
        column_name <> 'id' AS kept, if(figures.type = 'DOUBLE', 'float', 'int') AS dtype,
        figures.levels AS distinct_values
    FROM (SELECT {'type': typeof(min(COLUMNS(*))), 'levels': count(DISTINCT COLUMNS(*))} FROM policies_train)
        UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
)
SELECT *, count(*) OVER (PARTITION BY role, level)::INT AS peers FROM described
