SELECT instance_id, dataset_id, probe_id,
       sqrt(list_sum(list_transform(list_zip(features, probe), lambda p: (p[1] - p[2]) ** 2))) AS distance
FROM ${usable_instances}
JOIN (SELECT dataset_id, min(instance_id) AS probe_id, arg_min(features, instance_id) AS probe
      FROM ${usable_instances} WHERE split = 'test' GROUP BY ALL) USING (dataset_id)
WHERE split = 'train'
