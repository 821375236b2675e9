SELECT pick_id, list_id, stream_id, seq, newest - seq + 1 AS age
FROM row_picks
JOIN (SELECT *, max(seq) OVER (PARTITION BY stream_id) AS newest FROM ${distinct_readings}) USING (stream_id, seq)
WHERE age <= 1000
