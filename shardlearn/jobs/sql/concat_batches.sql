SELECT instance_id, dataset_id, (split = 'test')::INT AS side,
       row_number() OVER (PARTITION BY dataset_id ORDER BY side, instance_id) - 1 AS new_pos, features, label
FROM ${usable_instances}
