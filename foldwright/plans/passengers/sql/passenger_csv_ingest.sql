WITH split_lines AS (
    SELECT *,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),){12}') AS well_formed,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS f
    FROM passenger_lines
    WHERE line_no <> 1 AND raw_line <> ''
), checked AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN NOT regexp_full_match(f[1], '-?[0-9]{1,18}')
            OR len(list_filter([f[2], f[3], f[7], f[8]], lambda x: NOT regexp_full_match(x, '-?[0-9]{1,9}'))) > 0
            OR len(list_filter([f[6], f[10]], lambda x: NOT regexp_full_match(x, '-?[0-9]{1,9}(\.[0-9]+)?'))) > 0
            THEN 'bad_number'
        WHEN f[1] IS NULL THEN 'no_id'
        ELSE 'ok' END AS status
    FROM split_lines
), records AS (
    SELECT line_id, exported_at, status,
        f[1]::BIGINT AS passengerid, f[2]::INT AS survived, f[3]::INT AS pclass, f[4] AS name, f[5] AS sex,
        f[6]::DOUBLE AS age, f[7]::INT AS sibsp, f[8]::INT AS parch, f[9] AS ticket, f[10]::DOUBLE AS fare,
        f[11] AS cabin, f[12] AS embarked
    FROM (SELECT * REPLACE (CASE WHEN status = 'ok' THEN f END AS f) FROM checked)
)
SELECT * EXCLUDE (exported_at) FROM records
