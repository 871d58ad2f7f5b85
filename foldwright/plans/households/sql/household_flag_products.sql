WITH stacked AS (
    SELECT 'train' AS split, * FROM members_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM members_test
), cells AS (
    SELECT split, id, name, value
    FROM (SELECT * REPLACE (if(v14a = 1 AND abastaguano = 0, 0, sanitario1) AS sanitario1) FROM stacked)
        UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (split, id, idhogar, dependency, edjefe, edjefa))))
    WHERE value = 1
), families(family, pattern) AS (
    VALUES ('epared', 'epared.'), ('etecho', 'etecho.'), ('eviv', 'eviv.'), ('wall', 'pared.*'), ('floor', 'piso.*'),
        ('roof', 'techo.*'), ('power', 'public|planpri|noelec|coopele'), ('fuel', 'energcocinar.'),
        ('toilet', 'sanitario.'), ('rubbish', 'elimbasu.'), ('water', 'abastagua.*'), ('area', 'area.'),
        ('region', 'lugar.'), ('education', 'instlevel.')
), members_of AS MATERIALIZED (
    SELECT name, family FROM (SELECT DISTINCT name FROM cells) JOIN families ON regexp_full_match(name, pattern)
), flags AS (
    SELECT split, id, family, name, value FROM cells JOIN members_of USING (name)
), pairs AS (
    SELECT split, id, a.family || ' ' || b.family AS crossed, 'new_' || a.name || '_x_' || b.name AS name,
        a.value * b.value AS value
    FROM flags a JOIN flags b USING (split, id)
    WHERE crossed IN (
        'epared etecho', 'epared eviv', 'etecho eviv', 'wall floor', 'wall roof', 'floor roof', 'power fuel',
        'toilet rubbish', 'water toilet', 'area education', 'region education'
    )
), products AS (
    SELECT split, id, name, value FROM pairs
    UNION ALL
    SELECT split, id, p.name || '_x_' || c.name, p.value * c.value
    FROM (
        SELECT *, CASE crossed WHEN 'epared etecho' THEN 'eviv' WHEN 'wall floor' THEN 'roof' END AS family FROM pairs
    ) p
    JOIN flags c USING (split, id, family)
)
SELECT split, id, coalesce(active, []) AS active
FROM stacked
LEFT JOIN (SELECT split, id, list(name ORDER BY name) AS active FROM products GROUP BY ALL) USING (split, id)
