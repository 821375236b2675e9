SELECT image_id, kept_columns,
       array_to_string(list_transform(pixels, lambda x, i: (x >= 0.5 AND (i - 1) % width < kept_columns)::INT), '')
           AS masked,
       len(list_filter(pixels, lambda x, i: x >= 0.5 AND (i - 1) % width >= kept_columns))::INT AS n_cleared
FROM (SELECT *, round_even(width * 0.75, 0)::INT AS kept_columns FROM ${complete_images})
