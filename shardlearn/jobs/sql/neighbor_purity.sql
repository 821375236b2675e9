SELECT instance_id, dataset_id, count(DISTINCT neighbor_label)::INT AS n_labels, n_labels = 1 AS pure
FROM ${instance_neighbors}
WHERE split = 'train' AND neighbor_pos < 7 AND n_train >= 7
GROUP BY instance_id, dataset_id
