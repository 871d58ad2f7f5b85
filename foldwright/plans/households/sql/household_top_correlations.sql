WITH correlations AS (
    SELECT feature, corr(value, target) AS correlation
    FROM (SELECT * EXCLUDE (id, idhogar, dependency, edjefe, edjefa) FROM members_train WHERE parentesco1 = 1)
        UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
    GROUP BY feature
    HAVING count(DISTINCT value) > 1 AND count(DISTINCT target) > 1
)
SELECT 'top' AS side, row_number() OVER (ORDER BY round(correlation, 9) DESC, feature)::INT AS place, *
FROM correlations
QUALIFY place <= 40
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY round(correlation, 9), feature)::INT AS place, *
FROM correlations
QUALIFY place <= 20
