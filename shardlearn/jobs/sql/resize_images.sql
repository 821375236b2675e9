WITH points AS (
    SELECT image_id, pos, width, pixels::DOUBLE[] AS grey,
           least(greatest((pos // 8 + 0.5) * height / 8 - 0.5, 0), height - 1) AS y,
           least(greatest((pos % 8 + 0.5) * width / 8 - 0.5, 0), width - 1) AS x,
           floor(y)::INT AS y0, ceil(y)::INT AS y1, floor(x)::INT AS x0, ceil(x)::INT AS x1
    FROM (SELECT *, unnest(range(64)) AS pos FROM ${complete_images})
)
SELECT image_id, list(
    (1 - (y - y0)) * ((1 - (x - x0)) * grey[y0 * width + x0 + 1] + (x - x0) * grey[y0 * width + x1 + 1])
    + (y - y0) * ((1 - (x - x0)) * grey[y1 * width + x0 + 1] + (x - x0) * grey[y1 * width + x1 + 1])
    ORDER BY pos)::FLOAT[] AS pixels
FROM points
GROUP BY image_id
