-- A pixel's weighted sum is, over the templates, its template value times the template's overlap with the other pixels.
WITH templates AS (
    SELECT label, unnest(range(784)) AS pos, if(unnest(pixels) >= 0.5, 1, -1) AS stored
    FROM ${mean_digits}
    WHERE label IN (8, 2)
), states AS (
    SELECT image_id, unnest(range(784)) AS pos, if(unnest(pixels) >= 0.5, 1, -1) AS state FROM ${usable_digits}
), pulls AS (
    SELECT image_id, pos, state,
           stored * (sum(stored * state) OVER (PARTITION BY image_id, label) - stored * state) AS pull
    FROM states LEFT JOIN templates USING (pos)
), updated AS (
    SELECT image_id, pos, state, coalesce(sum(pull), 0) >= 0 AS is_on FROM pulls GROUP BY ALL
)
SELECT image_id, string_agg(is_on::INT, '' ORDER BY pos) AS next_state,
       (count(*) FILTER (is_on != (state = 1)))::INT AS n_changed
FROM updated
GROUP BY ALL
