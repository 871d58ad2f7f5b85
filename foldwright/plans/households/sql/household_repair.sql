WITH stacked AS (
    SELECT 'train' AS split, * FROM members_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM members_test
), mended AS (
    SELECT * REPLACE (
        CASE WHEN edjefe = 'no' THEN 0 WHEN edjefe = 'yes' THEN if(parentesco1 = 1, escolari, 4)
            WHEN regexp_full_match(edjefe, '[0-9]+(\.[0-9]+)?') THEN edjefe::DOUBLE END AS edjefe,
        CASE WHEN edjefa = 'no' THEN 0 WHEN edjefa = 'yes' THEN if(parentesco1 = 1, escolari, 4)
            WHEN regexp_full_match(edjefa, '[0-9]+(\.[0-9]+)?') THEN edjefa::DOUBLE END AS edjefa,
        CASE WHEN sqbdependency >= 0 THEN sqrt(sqbdependency) END AS dependency,
        coalesce(rez_esc, 0) AS rez_esc, coalesce(sqbmeaned, 0) AS sqbmeaned, coalesce(meaneduc, 0) AS meaneduc,
        coalesce(v18q1, 0) AS v18q1, coalesce(v2a1, 0) AS v2a1,
        if(v14a = 1 AND sanitario1 = 1 AND abastaguano = 0, 0, v14a) AS v14a,
        if(v14a = 1 AND sanitario1 = 1 AND abastaguano = 0, 0, sanitario1) AS sanitario1
    )
    FROM stacked
), repaired AS (
    SELECT *, greatest(edjefe, edjefa) AS edjef,
        (techozinc + techoentrepiso + techocane + techootro = 0)::INT AS roof_waste_material,
        (public + planpri + noelec + coopele = 0)::INT AS electricity_other
    FROM mended
)
SELECT split, id, edjefe, edjefa, edjef, dependency, rez_esc, sqbmeaned, meaneduc, v18q1, v2a1, v14a, sanitario1,
    roof_waste_material, electricity_other
FROM repaired
