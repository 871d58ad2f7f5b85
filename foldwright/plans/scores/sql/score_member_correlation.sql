WITH final AS (
    SELECT * FROM prediction_log
    WHERE len(scores) = 2
    QUALIFY row_number() OVER (PARTITION BY task, model, case_id ORDER BY epoch DESC) = 1
), labels AS (
    SELECT task, model, case_id, (scores[2] > scores[1])::INT AS predicted FROM final
)
SELECT task, a.model AS model_a, b.model AS model_b, count(*) AS n, avg((a.predicted = b.predicted)::INT) AS agreement,
    nullif(corr(a.predicted, b.predicted), 'nan'::DOUBLE) AS correlation
FROM labels a JOIN labels b USING (task, case_id)
WHERE a.model < b.model
GROUP BY task, a.model, b.model
