SELECT stream_id, seq, (row_pos - greatest(n - 1000, 0))::INT AS memory_pos, raw_features AS features,
       label = 1 AS label
FROM ${usable_readings}
WHERE memory_pos >= 0
