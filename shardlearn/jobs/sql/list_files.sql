SELECT folder, file_name, left(file_name, -4) AS stem,
       row_number() OVER (PARTITION BY folder ORDER BY file_name) - 1 AS file_pos
FROM image_files
WHERE file_name ILIKE '%.tif'
