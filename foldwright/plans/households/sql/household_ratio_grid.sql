WITH stacked AS (
    SELECT 'train' AS split, * FROM members_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM members_test
), sizes AS (
    SELECT split, id, resource, amount, hogar_adul - hogar_mayor AS adult,
        hogar_adul, hogar_mayor, hogar_nin, hogar_total, r4h1, r4h2, r4h3, r4m1, r4m2, r4m3, r4t1, r4t2, r4t3,
        hhsize
    FROM stacked UNPIVOT INCLUDE NULLS (amount FOR resource IN (v2a1, rooms, bedrooms, v18q1, qmobilephone, rez_esc))
)
SELECT split, id, resource, coalesce(amount / nullif(COLUMNS('^(adult|hogar_.*|r4..|hhsize)$'), 0), 0) AS 'per_\0'
FROM sizes
