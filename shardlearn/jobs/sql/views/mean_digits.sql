-- The mean training image of each digit, in double precision.
SELECT label, n_images, first_image_id, list(mean ORDER BY pos) AS pixels
FROM (
    SELECT label, pos, count(*) AS n_images, min(image_id) AS first_image_id, avg(pixel::DOUBLE) AS mean
    FROM (SELECT label, image_id, unnest(range(784)) AS pos, unnest(pixels) AS pixel
          FROM ${usable_digits} WHERE split = 'train')
    GROUP BY ALL
)
GROUP BY ALL
