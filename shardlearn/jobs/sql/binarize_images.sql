SELECT image_id, list_transform(pixels, lambda x: x >= 0.5) AS bits,
       list_transform(pixels, lambda x: if(x >= 0.5, 1, -1)) AS bipolar,
       len(list_filter(pixels, lambda x: x >= 0.5))::INT AS n_on
FROM ${complete_images}
