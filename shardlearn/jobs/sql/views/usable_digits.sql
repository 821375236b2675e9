-- Complete 28 x 28 images with a digit as label and a known split.
SELECT * FROM ${complete_images}
WHERE height = 28 AND width = 28 AND label BETWEEN 0 AND 9 AND split IN ('train', 'test')
