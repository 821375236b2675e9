SELECT instance_id, neighbor_pos, dataset_id, neighbor_id, neighbor_label, distance
FROM ${instance_neighbors}
WHERE split = 'test' AND neighbor_pos < 10 AND n_train >= 10
