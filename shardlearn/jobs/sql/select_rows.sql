WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY seq) - 1 AS old_pos,
           count(*) OVER (PARTITION BY stream_id) AS n
    FROM ${distinct_readings}
), selected AS (
    SELECT 'range' AS selection, * FROM numbered WHERE old_pos >= n // 2
    UNION ALL
    SELECT 'mask', * FROM numbered WHERE label = 1
)
SELECT selection, stream_id, seq, old_pos,
       row_number() OVER (PARTITION BY selection, stream_id ORDER BY seq) - 1 AS new_pos, label
FROM selected
