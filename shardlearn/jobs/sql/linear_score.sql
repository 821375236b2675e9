WITH networks AS MATERIALIZED (
    SELECT network_id, dataset_id, output_units
    FROM cascade_networks JOIN datasets USING (dataset_id)
    WHERE len(hidden_units) = 0 AND len(output_units) = if(n_classes = 2, 1, n_classes)
      AND len(output_units) = len(list_filter(output_units, lambda u: isfinite(u.bias) AND len(u.weights) = n_features
          AND len(list_filter(u.weights, lambda w: isfinite(w))) = n_features))
), scored AS (
    SELECT network_id, instance_id,
           list_transform(output_units, lambda u: u.bias + list_dot_product(u.weights, features)) AS scores
    FROM networks JOIN ${shaped_instances} USING (dataset_id)
), raised AS (
    SELECT *, list_transform(scores, lambda s: exp(s - list_max(scores))) AS powers FROM scored
)
SELECT network_id, instance_id,
       if(len(scores) = 1, [1 / (1 + exp(-scores[1]))], list_transform(powers, lambda p: p / list_sum(powers)))
           AS probabilities,
       if(len(scores) = 1, (probabilities[1] >= 0.5)::INT, list_position(scores, list_max(scores)) - 1)::INT
           AS prediction
FROM raised
