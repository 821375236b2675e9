-- Aligned data and label lines that hold eight decimal numbers and a label of 0 or 1.
WITH fields AS (
    SELECT feed_id, row_pos, regexp_extract_all(data_line, '[^ \t\r]+') AS data_fields,
           regexp_extract_all(label_line, '[^ \t\r]+') AS label_fields
    FROM ${zip_by_position}
), numbers AS (
    SELECT feed_id, row_pos, list_transform(data_fields || label_fields, lambda field:
        if(regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(try_cast(field AS FLOAT)), try_cast(field AS DOUBLE), NULL)) AS parsed
    FROM fields
    WHERE len(data_fields) = 8 AND len(label_fields) = 1
)
SELECT feed_id, row_pos AS pair_pos, parsed[1:8] AS measures, parsed[9] = 1 AS label
FROM numbers
WHERE list_count(parsed) = 9 AND parsed[9] IN (0, 1)
