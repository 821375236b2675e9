WITH feeds AS MATERIALIZED (
    SELECT * REPLACE (features::DOUBLE[] AS features) FROM ${stream_dataset_load}
), tested AS (
    SELECT *, (row_pos - 1000) // 500 AS batch_id FROM feeds WHERE row_pos >= 1000
), votes AS (
    SELECT feed_id, batch_id, t.row_pos, t.label,
           arg_min(m.label::INT, (list_distance(t.features, m.features), m.row_pos), 9) AS nearest_labels
    FROM tested t JOIN feeds m USING (feed_id)
    WHERE m.row_pos BETWEEN 500 * batch_id AND 500 * batch_id + 999
    GROUP BY ALL
)
SELECT feed_id, batch_id, count(*) AS n_rows, count(*) FILTER (label = (list_sum(nearest_labels) >= 5)) AS n_correct,
       n_correct / n_rows AS accuracy
FROM votes
GROUP BY feed_id, batch_id
