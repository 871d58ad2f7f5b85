WITH ranked AS (
    SELECT task, model, epoch, split, truth, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM (SELECT DISTINCT * FROM prediction_log WHERE len(scores) = 2 AND truth IN (0, 1))
    WINDOW rising AS (PARTITION BY task, model, epoch, split ORDER BY scores[2])
)
SELECT task, model, epoch, split, count(*) FILTER (truth = 1) AS positives, count(*) FILTER (truth = 0) AS negatives,
    (sum(truth * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
    2 * auc - 1 AS gini
FROM ranked
GROUP BY task, model, epoch, split
