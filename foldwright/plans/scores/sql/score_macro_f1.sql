WITH outcomes AS (
    SELECT DISTINCT *, (list_position(scores, list_max(scores)) - 1)::INT AS predicted,
        -ln(least(greatest(scores[truth + 1], 1e-7), 1 - 1e-7)) AS loss
    FROM prediction_log
    WHERE truth >= 0 AND truth < len(scores)
), per_class AS (
    SELECT task, model, epoch, split, label, count(*) AS n, avg((truth = predicted)::INT) AS accuracy,
        count(*) FILTER (truth = label AND predicted = label) AS hits,
        count(*) FILTER ((truth = label) <> (predicted = label)) AS misses
    FROM (SELECT *, unnest(range(len(scores))) AS label FROM outcomes)
    GROUP BY ALL
)
SELECT task, model, epoch, split, n, count(*)::INT AS classes, accuracy, avg(2 * hits / (2 * hits + misses)) AS macro_f1
FROM per_class
WHERE hits + misses > 0
GROUP BY ALL
