SELECT image_id, height, width, row_number() OVER (PARTITION BY height, width ORDER BY image_id) - 1 AS image_pos,
       [list_transform(range(height), lambda line: pixels[line * width + 1:(line + 1) * width])] AS tensor
FROM ${complete_images}
