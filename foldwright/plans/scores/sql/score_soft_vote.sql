WITH final AS (
    SELECT * FROM prediction_log
    WHERE scores IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task, model, case_id ORDER BY epoch DESC) = 1
), votes AS (
    SELECT task, case_id, label, count(*)::INT AS members, avg(score) AS vote,
        max(vote) OVER (PARTITION BY task, case_id) AS probability
    FROM (SELECT *, unnest(range(len(scores))) AS label, unnest(scores) AS score FROM final)
    GROUP BY task, case_id, label
)
SELECT task, case_id, members, min(label)::INT AS predicted, probability
FROM votes
WHERE probability - vote <= 1e-9
GROUP BY ALL
