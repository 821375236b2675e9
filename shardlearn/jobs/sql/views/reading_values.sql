-- The distinct finite values of each stream and column, with their rank and the facts of their column.
WITH ranked AS (
    SELECT *, row_number() OVER ascending - 1 AS rank, value - lag(value) OVER ascending AS gap
    FROM (SELECT DISTINCT stream_id, unnest(['c1', 'c2', 'c3', 'c4', 'c5', 'c6', 'c7', 'c8']) AS column_name,
                 unnest([c1, c2, c3, c4, c5, c6, c7, c8]) AS value
          FROM stream_readings)
    WHERE isfinite(value)
    WINDOW ascending AS (PARTITION BY stream_id, column_name ORDER BY value)
), measured AS (
    SELECT *, count(*) OVER series AS n_distinct, min(gap) OVER series AS min_gap,
           min(value) OVER series AS low, max(value) OVER series AS high
    FROM ranked
    WINDOW series AS (PARTITION BY stream_id, column_name)
)
SELECT *,
       bool_and(abs(gap / min_gap - round(gap / min_gap)) < 0.001)
           OVER (PARTITION BY stream_id, column_name) AS discrete
FROM measured
