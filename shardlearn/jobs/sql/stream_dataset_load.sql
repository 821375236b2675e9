WITH pairs AS MATERIALIZED (
    SELECT *, measures[2] AS weekday FROM ${feed_pairs}
), ranked AS (
    SELECT *, row_number() OVER ascending - 1 AS rank, weekday - lag(weekday) OVER ascending AS gap
    FROM (SELECT DISTINCT feed_id, weekday FROM pairs)
    WINDOW ascending AS (PARTITION BY feed_id ORDER BY weekday)
), measured AS (
    SELECT *, gap / min(gap) OVER feed AS multiple, count(*) OVER feed AS m,
           min(weekday) OVER feed AS low, max(weekday) OVER feed AS high
    FROM ranked
    WINDOW feed AS (PARTITION BY feed_id)
), angles AS (
    SELECT feed_id, weekday,
           CASE WHEN m = 1 THEN 0
                WHEN bool_and(abs(multiple - round(multiple)) < 0.001) OVER (PARTITION BY feed_id)
                    THEN 2 * pi() * rank / m
                ELSE 2 * pi() * (weekday - low) / (high - low) END AS angle
    FROM measured
)
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY pair_pos) - 1 AS row_pos,
       (list_transform([sin(angle), cos(angle)], lambda x: if(abs(x) < 1e-12, 0, x))
        || [measures[3]] || measures[5:8])::FLOAT[] AS features,
       label
FROM pairs JOIN angles USING (feed_id, weekday)
