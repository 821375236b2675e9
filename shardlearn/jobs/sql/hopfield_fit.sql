WITH positions AS (
    SELECT pos::INT AS pos, list(if(pixel >= 0.5, 1, -1)::DOUBLE ORDER BY image_id) AS signs
    FROM (SELECT image_id, unnest(range(784)) AS pos, unnest(pixels) AS pixel
          FROM ${usable_digits} WHERE split = 'train')
    GROUP BY ALL
)
SELECT a.pos AS i, b.pos AS j, if(i = j, 0, list_dot_product(a.signs, b.signs) / len(a.signs))::FLOAT AS weight
FROM positions a, positions b
