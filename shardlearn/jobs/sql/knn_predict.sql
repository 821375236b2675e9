WITH tallied AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id, neighbor_label ORDER BY neighbor_pos)::INT AS n_votes
    FROM ${knn_join}
)
SELECT instance_id, dataset_id, label, neighbor_label AS prediction, n_votes
FROM tallied JOIN instances USING (instance_id, dataset_id)
QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY n_votes DESC, neighbor_pos) = 1
