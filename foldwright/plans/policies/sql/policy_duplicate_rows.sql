SELECT copies, count(*) AS policies, count(*) * (copies - 1) AS surplus_rows, min(id) AS first_id
FROM (SELECT *, count(*) AS copies FROM policies_train GROUP BY ALL)
GROUP BY copies
