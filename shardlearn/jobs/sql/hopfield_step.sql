SELECT instance_id, dataset_id, list(sign(field)::INT ORDER BY i) AS next_state
FROM (
    SELECT instance_id, s.dataset_id, i, sum(total * value) AS field
    FROM ${pattern_values} s JOIN ${pattern_products} w ON w.dataset_id = s.dataset_id AND w.j = s.pos
    WHERE split = 'test'
    GROUP BY ALL
)
GROUP BY ALL
