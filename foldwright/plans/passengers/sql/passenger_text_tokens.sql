WITH stacked AS (
    SELECT 'train' AS split, * FROM passengers_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM passengers_test
)
SELECT split, passengerid,
    nullif(regexp_extract(name, '([A-Za-z]+)\.', 1), '') AS dot_title,
    regexp_extract(name, ' ([A-Za-z]+)\.', 1) AS spaced_title,
    CASE WHEN contains(name, ',') THEN trim(split_part(split_part(name, ',', 2), '.', 1), ' ') END AS comma_title,
    if(regexp_full_match(ticket, '[0-9]+'), 'X', split_part(trim(translate(ticket, './', ''), ' '), ' ', 1))
        AS ticket_prefix,
    coalesce(nullif(left(cabin, 1), ''), 'X') AS deck,
    length(name)::INT AS name_length
FROM stacked
