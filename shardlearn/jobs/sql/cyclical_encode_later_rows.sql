WITH halves AS (
    SELECT *, 2 * (row_number() OVER (stream ORDER BY seq) - 1) < count(*) OVER stream AS earlier
    FROM ${distinct_readings}
    WINDOW stream AS (PARTITION BY stream_id)
), cells AS (
    SELECT stream_id, seq, earlier, unnest(['c3', 'c5']) AS column_name, unnest([c3, c5]) AS value FROM halves
), fitted AS (
    SELECT *, min(gap) OVER (PARTITION BY stream_id, column_name) AS min_gap
    FROM (
        SELECT *, row_number() OVER ascending - 1 AS rank, value - lag(value) OVER ascending AS gap
        FROM (SELECT DISTINCT stream_id, column_name, value FROM cells WHERE earlier AND isfinite(value))
        WINDOW ascending AS (PARTITION BY stream_id, column_name ORDER BY value)
    )
), grids AS (
    SELECT stream_id, column_name, count(*) AS n_distinct, min(value) AS low, max(value) AS high,
           bool_and(abs(gap / min_gap - round(gap / min_gap)) < 0.001) AS discrete
    FROM fitted
    GROUP BY ALL
), points AS (
    SELECT stream_id, seq, column_name,
           CASE WHEN discrete IS NOT false THEN 2 * pi() * rank / n_distinct
                WHEN isfinite(value) THEN 2 * pi() * (value - low) / (high - low) END AS angle,
           if(abs(sin(angle)) < 1e-12, 0, sin(angle)) AS sine,
           if(abs(cos(angle)) < 1e-12, 0, cos(angle)) AS cosine,
           coalesce(isfinite(value), false) AND angle IS NULL AS unseen
    FROM cells LEFT JOIN grids USING (stream_id, column_name) LEFT JOIN fitted USING (stream_id, column_name, value)
    WHERE NOT earlier
)
SELECT stream_id, seq,
       a.sine AS c3_sin, a.cosine AS c3_cos, a.unseen AS c3_unseen,
       b.sine AS c5_sin, b.cosine AS c5_cos, b.unseen AS c5_unseen
FROM points a JOIN points b USING (stream_id, seq)
WHERE a.column_name = 'c3' AND b.column_name = 'c5'
