-- Images of any shape with all their pixels.
SELECT * FROM digit_images
WHERE height > 0 AND width > 0 AND len(pixels) = height::BIGINT * width
  AND len(list_filter(pixels, lambda x: isfinite(x))) = len(pixels)
