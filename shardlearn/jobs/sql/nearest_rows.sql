WITH measured AS (
    SELECT stream_id, seq, label, raw_features[2:6]::DOUBLE[] AS vector,
           list_distance(vector, arg_max(vector, seq) OVER (PARTITION BY stream_id)) AS distance
    FROM ${usable_readings}
    WHERE n >= 3
)
SELECT stream_id, (row_number() OVER (PARTITION BY stream_id ORDER BY distance, seq) - 1)::INT AS neighbor_pos,
       seq, label, distance
FROM measured
QUALIFY neighbor_pos < 3
