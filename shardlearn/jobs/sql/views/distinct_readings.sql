-- Each reading once.
SELECT DISTINCT stream_id, seq, c1, c2, c3, c4, c5, c6, c7, c8, label FROM stream_readings
