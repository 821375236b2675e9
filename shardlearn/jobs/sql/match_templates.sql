WITH binary_images AS (SELECT *, list_transform(pixels, lambda x: x >= 0.5) AS bits FROM ${usable_digits})
SELECT q.image_id, q.label, t.image_id IS NOT NULL AS matched, t.image_id AS template_id,
       coalesce(t.label, -1) AS prediction
FROM binary_images q LEFT JOIN (SELECT * FROM binary_images WHERE split = 'train') t USING (bits)
WHERE q.split = 'test'
QUALIFY row_number() OVER (PARTITION BY q.image_id ORDER BY t.image_id DESC) = 1
