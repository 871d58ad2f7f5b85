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
), prepared AS (
    SELECT * EXCLUDE (dependency),
        hogar_adul - hogar_mayor AS adult, (hogar_nin + hogar_mayor) / nullif(adult, 0) AS dependency,
        escolari / nullif(age, 0) AS escolari_age,
        [lugar1, lugar2, lugar3, lugar4, lugar5, lugar6] AS regions
    FROM repaired
), cells AS (
    SELECT split, id, idhogar, regions, name, value,
        regexp_full_match(name,
            'rez_esc|dis|(fe)?male|estadocivil.|parentesco([2-9]|1.)|instlevel.|epared.|etecho.|eviv.'
            || '|refrig|television|mobilephone|area.|v18q|edjef') AS counted,
        regexp_full_match(name,
            'adult|hogar_.*|r4..|hhsize|escolari|age|escolari_age|dependency|bedrooms|overcrowding|rooms'
            || '|qmobilephone|v18q1') AS described
    FROM prepared
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (split, id, idhogar, regions, target, tamhog))))
), by_household AS (
    SELECT split, idhogar, name, described,
        if(min(value) = max(value), min(value), avg(value)) AS mean,
        stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
        coalesce(sum(value), 0) AS sum, count(value) AS count, max(value) - min(value) AS range
    FROM cells
    WHERE counted OR described
    GROUP BY split, idhogar, name, described
)
SELECT split, idhogar, name AS column_name, if(described, mean, NULL) AS mean, if(described, std, NULL) AS std,
    if(described, min, NULL) AS min, if(described, max, NULL) AS max, sum, count, if(described, range, NULL) AS range
FROM by_household
