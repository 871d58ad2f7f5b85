WITH RECURSIVE outcomes AS (
    SELECT DISTINCT *, (list_position(scores, list_max(scores)) - 1)::INT AS predicted,
        -ln(least(greatest(scores[truth + 1], 1e-7), 1 - 1e-7)) AS loss
    FROM prediction_log
    WHERE truth >= 0 AND truth < len(scores)
), epochs AS (
    SELECT task, model, epoch, avg(loss) AS loss, row_number() OVER (PARTITION BY task, model ORDER BY epoch) AS step
    FROM outcomes
    WHERE split = 'valid'
    GROUP BY task, model, epoch
), replay AS (
    SELECT task, model, step, epoch, epoch AS best_epoch, loss AS best_loss, 0 AS waited FROM epochs WHERE step = 1
    UNION ALL
    SELECT e.task, e.model, e.step, e.epoch, if(best_loss - loss > 1e-12, e.epoch, best_epoch),
        if(best_loss - loss > 1e-12, loss, best_loss), if(best_loss - loss > 1e-12, 0, waited + 1)
    FROM replay r JOIN epochs e ON e.task = r.task AND e.model = r.model AND e.step = r.step + 1
    WHERE waited < 5
)
SELECT task, model, epoch AS stop_epoch, waited = 5 AS stopped_early, best_epoch, best_loss
FROM replay
QUALIFY step = max(step) OVER (PARTITION BY task, model)
