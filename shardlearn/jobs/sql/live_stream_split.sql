SELECT stream_id, seq, if(seq < 1000, -1, (seq - 1000) // 500) AS batch_id, weekly_features AS features,
       label = 1 AS label
FROM ${usable_readings}
