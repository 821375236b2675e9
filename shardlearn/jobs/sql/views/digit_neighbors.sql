-- The ten nearest training images of each test digit, with their place from 1.
WITH digits AS MATERIALIZED (
    SELECT image_id, split, height, width, label, pixels::DOUBLE[] AS pixels FROM ${usable_digits}
), distances AS MATERIALIZED (
    SELECT q.image_id, q.label, t.image_id AS neighbor_id, t.label AS neighbor_label,
           list_distance(q.pixels, t.pixels) AS distance
    FROM (FROM digits WHERE split = 'test') q JOIN (FROM digits WHERE split = 'train') t USING (height, width)
)
SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY distance, neighbor_id) AS place
FROM distances
QUALIFY place <= 10 AND count(*) OVER (PARTITION BY image_id) >= 10
