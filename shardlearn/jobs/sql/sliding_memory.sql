WITH states AS (
    SELECT *, least(1000 + 100 * n_added, n) AS memory_end
    FROM (SELECT stream_id, n, unnest(range(ceil(greatest(n - 1000, 0) / 100)::BIGINT + 1)) AS n_added
          FROM (SELECT DISTINCT stream_id, n FROM ${usable_readings}))
)
SELECT stream_id, n_added, count(*) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) FILTER (label = 1) AS n_positive, avg(c5) AS mean_c5
FROM states JOIN ${usable_readings} USING (stream_id)
WHERE row_pos >= memory_end - 1000 AND row_pos < memory_end
GROUP BY ALL
