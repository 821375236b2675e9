WITH streams AS MATERIALIZED (
    SELECT stream_id, seq, weekly_features::DOUBLE[] AS features, label FROM ${usable_readings}
), tested AS (
    SELECT *, (seq - 1000) // 500 AS batch_id FROM streams WHERE seq >= 1000
), votes AS (
    SELECT stream_id, batch_id, t.seq, t.label, count(*) AS n_memory,
           arg_min(m.label, (list_distance(t.features, m.features), m.seq), 9) AS nearest_labels
    FROM tested t JOIN streams m USING (stream_id)
    WHERE m.seq BETWEEN 500 * batch_id AND 500 * batch_id + 999
    GROUP BY ALL
)
SELECT stream_id, batch_id, n_memory, count(*) AS n_rows,
       count(*) FILTER ((label = 1) = (list_sum(nearest_labels) >= 5)) AS n_correct, n_correct / n_rows AS accuracy
FROM votes
WHERE n_memory >= 9
GROUP BY stream_id, batch_id, n_memory
