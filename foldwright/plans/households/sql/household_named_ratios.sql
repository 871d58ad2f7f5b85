WITH stacked AS (
    SELECT 'train' AS split, * FROM members_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM members_test
)
SELECT split, id,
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
    refrig + computer + television + mobilephone AS no_appliances
FROM stacked
