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
        hogar_adul - hogar_mayor AS adult, hogar_nin + hogar_mayor AS dependency_count,
        dependency_count / nullif(adult, 0) AS dependency,
        hogar_nin / nullif(hogar_total, 0) AS child_percent,
        hogar_mayor / nullif(hogar_total, 0) AS elder_percent,
        hogar_adul / nullif(hogar_total, 0) AS adult_percent,
        COLUMNS('^r4..$') / nullif(hogar_total, 0) AS '\0_percent',
        COLUMNS('^r4..$') / nullif(hhsize, 0) AS '\0_in_household_size',
        (hacdor + hacapo) / 2 AS overcrowding_room_and_bedroom, hogar_nin - r4t1 AS age_12_19,
        escolari / nullif(age, 0) AS escolari_age,
        coalesce(rez_esc, 0) / nullif(age, 0) AS rez_esc_age,
        coalesce(rez_esc, 0) / nullif(escolari, 0) AS rez_esc_escolari,
        qmobilephone / nullif(tamviv, 0) AS phones_per_capita,
        coalesce(v18q1, 0) / nullif(tamviv, 0) AS tablets_per_capita,
        rooms / nullif(tamviv, 0) AS rooms_per_capita,
        coalesce(v2a1, 0) / nullif(tamviv, 0) AS rent_per_capita,
        coalesce(v18q1, 0) * qmobilephone AS tablets_x_phones,
        computer * mobilephone * television * v18q * refrig AS electronics,
        refrig + computer + television + mobilephone AS no_appliances,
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
), own AS (
    SELECT split, id, name, value FROM cells
    UNION ALL
    SELECT split, id, name, value FROM products
    UNION ALL
    SELECT split, id, 'new_' || a.name || '_per_' || b.name, coalesce(a.value / nullif(b.value, 0), 0)
    FROM cells a JOIN cells b USING (split, id)
    WHERE a.name IN ('v2a1', 'rooms', 'bedrooms', 'v18q1', 'qmobilephone', 'rez_esc')
        AND regexp_full_match(b.name, 'adult|hogar_.*|r4..|hhsize')
), by_household AS (
    SELECT split, idhogar, name, described,
        if(min(value) = max(value), min(value), avg(value)) AS mean,
        stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
        coalesce(sum(value), 0) AS sum, count(value) AS count, max(value) - min(value) AS range
    FROM cells
    WHERE counted OR described
    GROUP BY split, idhogar, name, described
), by_region AS (
    SELECT split, idhogar, region_no, flag, name,
        if(min(value) = max(value), min(value), avg(value)) AS mean,
        stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
        coalesce(sum(value), 0) AS sum, count(value) AS count, max(value) - min(value) AS range
    FROM (SELECT *, unnest(range(1, 7)) AS region_no, unnest(regions) AS flag FROM cells WHERE counted)
    GROUP BY split, idhogar, region_no, flag, name
), heads AS (
    SELECT split, id, idhogar, target, regions FROM prepared WHERE parentesco1 = 1
), features AS (
    SELECT split, target, name AS feature, if(name = 'dependency', coalesce(value, 0), value) AS value
    FROM own JOIN heads USING (split, id)
    WHERE name NOT IN (SELECT name FROM own GROUP BY split, name HAVING count(DISTINCT value) = 1)
        AND NOT regexp_full_match(name, 'agesq|hogar_adul|sqb.*')
    UNION ALL
    SELECT split, target, 'hh_' || name || '_' || statistic, value
    FROM (FROM by_household UNPIVOT INCLUDE NULLS (value FOR statistic IN (mean, std, min, max, sum, count, range)))
    JOIN heads USING (split, idhogar)
    WHERE described OR statistic IN ('sum', 'count')
    UNION ALL
    SELECT split, target, 'lugar' || region_no || '_' || name || '_' || statistic, value
    FROM (FROM by_region UNPIVOT INCLUDE NULLS (value FOR statistic IN (mean, std, min, max, sum, count, range)))
    JOIN heads USING (split, idhogar)
    WHERE flag = regions[region_no]
)
SELECT feature,
    count(value) FILTER (split = 'train') AS train_filled, count(value) FILTER (split = 'test') AS test_filled,
    avg(value) FILTER (split = 'train') AS train_mean, avg(value) FILTER (split = 'test') AS test_mean,
    nullif(corr(value, target), 'nan'::DOUBLE) AS correlation
FROM features
GROUP BY feature
