SELECT image_id, split, row_number() OVER (PARTITION BY split ORDER BY image_id) - 1 AS image_pos, label,
       pixels::DOUBLE[] AS pixels
FROM ${usable_digits}
WHERE label IN (3, 6, 9)
