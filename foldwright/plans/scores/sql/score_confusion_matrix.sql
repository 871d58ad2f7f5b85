WITH outcomes AS (
    SELECT DISTINCT *, (list_position(scores, list_max(scores)) - 1)::INT AS predicted,
        -ln(least(greatest(scores[truth + 1], 1e-7), 1 - 1e-7)) AS loss
    FROM prediction_log
    WHERE truth >= 0 AND truth < len(scores)
), grid AS (
    SELECT *, unnest(range(classes))::INT AS predicted
    FROM (
        SELECT *, unnest(range(classes))::INT AS truth
        FROM (SELECT DISTINCT task, model, epoch, split, len(scores) AS classes FROM outcomes)
    )
)
SELECT task, model, epoch, split, truth, predicted, count(case_id) AS n
FROM grid LEFT JOIN outcomes USING (task, model, epoch, split, truth, predicted)
GROUP BY ALL
