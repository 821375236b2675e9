WITH changes AS (
    SELECT run_id, epoch, loss,
           CASE WHEN count(*) OVER recent = 5 AND min(loss) OVER recent > 0
                THEN (max(loss) OVER recent - min(loss) OVER recent) / min(loss) OVER recent END AS loss_change
    FROM (SELECT DISTINCT run_id, epoch, loss::DOUBLE AS loss FROM loss_log WHERE isfinite(loss))
    WINDOW recent AS (PARTITION BY run_id ORDER BY epoch ROWS 4 PRECEDING)
)
SELECT run_id, epoch, loss_change, coalesce(loss_change <= 1e-7, false) AS plateau,
       epoch IS NOT DISTINCT FROM min(epoch) FILTER (plateau OR loss <= 0) OVER (PARTITION BY run_id) AS first_stop
FROM changes
