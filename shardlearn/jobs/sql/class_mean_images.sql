SELECT label, (row_number() OVER (ORDER BY first_image_id) - 1)::INT AS template_pos, n_images,
       pixels::FLOAT[] AS pixels
FROM ${mean_digits}
