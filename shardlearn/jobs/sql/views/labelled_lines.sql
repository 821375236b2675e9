-- The lines of the labelled files, with their header's facts, their numbers and whether they are valid records.
WITH cells AS (
    SELECT *, list_transform(string_split(line, chr(9)), lambda cell: trim(cell, ' ' || chr(13))) AS cells
    FROM dataset_lines
    WHERE regexp_full_match(file_path, 'datasets/[^/]*\.[tT][sS][vV]')
), headers AS (
    SELECT file_path, (list_position(cells, 'target') - 1)::INT AS target_pos, (len(cells) - 1)::INT AS n_features
    FROM cells
    WHERE line_no = 0 AND list_contains(cells, 'target')
), parsed AS (
    SELECT *, list_transform(cells, lambda cell:
        if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(try_cast(cell AS FLOAT)), try_cast(cell AS DOUBLE), NULL)) AS numbers
    FROM cells LEFT JOIN headers USING (file_path)
)
SELECT *, numbers[target_pos + 1] AS target,
       coalesce(line_no > 0 AND len(numbers) = n_features + 1 AND list_count(numbers) = len(numbers)
                AND target IN (0, 1), false) AS is_valid
FROM parsed
