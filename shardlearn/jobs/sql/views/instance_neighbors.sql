-- Every usable instance with all the training instances of its data set, ranked by distance.
SELECT *,
       (row_number() OVER (PARTITION BY instance_id ORDER BY distance, neighbor_id) - 1)::INT AS neighbor_pos,
       count(*) OVER (PARTITION BY instance_id) AS n_train
FROM (
    SELECT q.instance_id, dataset_id, q.split, q.label, t.instance_id AS neighbor_id, t.label AS neighbor_label,
           sqrt(list_sum(list_transform(list_zip(q.features, t.features), lambda p: (p[1] - p[2]) ** 2))) AS distance
    FROM ${usable_instances} q JOIN ${usable_instances} t USING (dataset_id)
    WHERE t.split = 'train'
)
