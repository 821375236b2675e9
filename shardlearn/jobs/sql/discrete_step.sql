SELECT stream_id, column_name, count(value) AS n_distinct, coalesce(max(min_gap) FILTER (discrete), 0) AS grid_step
FROM (SELECT DISTINCT stream_id, unnest(['c1', 'c2', 'c3', 'c4', 'c5', 'c6', 'c7', 'c8']) AS column_name
      FROM stream_readings)
LEFT JOIN ${reading_values} USING (stream_id, column_name)
GROUP BY ALL
