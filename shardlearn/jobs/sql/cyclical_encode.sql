WITH points AS (
    SELECT stream_id, column_name, value,
           CASE WHEN n_distinct = 1 THEN 0
                WHEN discrete THEN 2 * pi() * rank / n_distinct
                ELSE 2 * pi() * (value - low) / (high - low) END AS angle,
           if(abs(sin(angle)) < 1e-12, 0, sin(angle)) AS sine,
           if(abs(cos(angle)) < 1e-12, 0, cos(angle)) AS cosine
    FROM ${reading_values}
)
SELECT r.stream_id, seq, a.sine AS c3_sin, a.cosine AS c3_cos, b.sine AS c5_sin, b.cosine AS c5_cos
FROM ${distinct_readings} r
LEFT JOIN (SELECT * FROM points WHERE column_name = 'c3') a ON a.stream_id = r.stream_id AND a.value = c3
LEFT JOIN (SELECT * FROM points WHERE column_name = 'c5') b ON b.stream_id = r.stream_id AND b.value = c5
