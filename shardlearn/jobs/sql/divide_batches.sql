SELECT stream_id, batch_id, count(*) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) FILTER (label = 1) AS n_positive
FROM (SELECT *, (row_number() OVER (PARTITION BY stream_id ORDER BY seq) - 1) // 100 AS batch_id
      FROM ${distinct_readings})
GROUP BY ALL
