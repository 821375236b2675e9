SELECT image_id, label, min(distance) AS nearest_distance, max(distance) AS kth_distance,
       count(*) FILTER (neighbor_label = label) AS n_agreeing
FROM ${digit_neighbors}
GROUP BY ALL
