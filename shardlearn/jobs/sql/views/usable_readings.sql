-- Readings with finite measures and a label, with both feature vectors and their position among such readings.
SELECT *,
       [c2, c3, c5, c6, c7, c8]::FLOAT[] AS raw_features,
       [sin(2 * pi() * (c2 - 1) / 7), cos(2 * pi() * (c2 - 1) / 7), c3, c5, c6, c7, c8]::FLOAT[] AS weekly_features,
       row_number() OVER (PARTITION BY stream_id ORDER BY seq) - 1 AS row_pos,
       count(*) OVER (PARTITION BY stream_id) AS n
FROM ${distinct_readings}
WHERE isfinite(c2) AND isfinite(c3) AND isfinite(c5) AND isfinite(c6) AND isfinite(c7) AND isfinite(c8)
  AND label IN (0, 1)
