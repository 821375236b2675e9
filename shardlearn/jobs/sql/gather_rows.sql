SELECT pick_id, list_id, row_number() OVER (PARTITION BY list_id ORDER BY pick_id) - 1 AS new_pos, stream_id, seq,
       [c1, c2, c3, c4, c5, c6, c7, c8] AS features, label
FROM row_picks JOIN ${distinct_readings} USING (stream_id, seq)
