WITH outcomes AS (
    SELECT DISTINCT *, (list_position(scores, list_max(scores)) - 1)::INT AS predicted,
        -ln(least(greatest(scores[truth + 1], 1e-7), 1 - 1e-7)) AS loss
    FROM prediction_log
    WHERE truth >= 0 AND truth < len(scores)
)
SELECT task, model, epoch, split, count(*) AS n, count(*) FILTER (predicted = truth) AS correct,
    correct / n AS accuracy, avg(loss) AS log_loss
FROM outcomes
GROUP BY task, model, epoch, split
