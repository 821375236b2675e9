SELECT stream_id, seq, row_pos, if(row_pos < 1000, -1, (row_pos - 1000) // 100) AS batch_id,
       raw_features AS features, label = 1 AS label
FROM ${usable_readings}
