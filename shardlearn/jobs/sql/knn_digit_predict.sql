WITH tallied AS (
    SELECT *, row_number() OVER (PARTITION BY image_id, neighbor_label ORDER BY place) AS n_votes
    FROM ${digit_neighbors}
)
SELECT image_id, label, first(neighbor_label ORDER BY n_votes DESC, place) AS prediction,
       arg_min(neighbor_id, place) AS nearest_id
FROM tallied
GROUP BY ALL
