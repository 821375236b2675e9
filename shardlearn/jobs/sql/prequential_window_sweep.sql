WITH streams AS MATERIALIZED (
    SELECT stream_id, row_pos, weekly_features::DOUBLE[] AS features, label FROM ${usable_readings}
), tested AS (
    SELECT *, (row_pos - window_size) // batch_size AS batch_id
    FROM streams
    JOIN (VALUES (100, 500), (200, 100), (1000, 100)) settings(window_size, batch_size) ON row_pos >= window_size
), votes AS (
    SELECT stream_id, window_size, batch_size, batch_id, t.row_pos, t.label,
           arg_min(m.label, (list_distance(t.features, m.features), m.row_pos), 9) AS nearest_labels
    FROM tested t JOIN streams m USING (stream_id)
    WHERE m.row_pos BETWEEN batch_size * batch_id AND batch_size * batch_id + window_size - 1
    GROUP BY ALL
), batches AS (
    SELECT stream_id, window_size, batch_size, batch_id, count(*) AS n_rows,
           count(*) FILTER ((label = 1) = (list_sum(nearest_labels) >= 5)) AS n_right
    FROM votes
    GROUP BY ALL
)
SELECT stream_id, window_size, batch_size, count(*) AS n_batches, sum(n_rows)::BIGINT AS n_tested,
       sum(n_right)::BIGINT AS n_correct, avg(n_right / n_rows) AS mean_accuracy
FROM batches
GROUP BY ALL
