-- Each feature of each usable instance, stretched from 0..1 to -1..1.
SELECT instance_id, dataset_id, split, unnest(range(n_features))::INT AS pos, 2 * unnest(features) - 1 AS value
FROM ${usable_instances}
