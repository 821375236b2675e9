SELECT file_path, line_no, file_path[10:-5] AS dataset,
       row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS row_pos,
       list_filter(numbers, lambda number, index: index != target_pos + 1)::FLOAT[] AS features,
       target = 1 AS label
FROM ${labelled_lines}
WHERE is_valid
