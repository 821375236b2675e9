SELECT image_id, split, row_number() OVER (PARTITION BY split ORDER BY image_id) - 1 AS image_pos,
       if(label IN (2, 7), label, -1) AS label, pixels
FROM ${usable_digits}
