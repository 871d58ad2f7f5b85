WITH split_lines AS (
    SELECT *,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),){12}') AS well_formed,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS f
    FROM passenger_lines
    WHERE line_no <> 1 AND raw_line <> ''
), fields AS (
    SELECT file_name, unnest(range(1, 13))::INT AS field_no, unnest(f) AS field FROM split_lines WHERE well_formed
)
SELECT file_name, field_no,
    CASE
        WHEN count(field) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]{1,18}')) THEN 'integer'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]{1,18}(\.[0-9]+)?')) THEN 'float'
        ELSE 'text' END AS inferred_type,
    count(field) AS filled, count(*) - count(field) AS missing
FROM fields
GROUP BY file_name, field_no
