SELECT file_path, target_pos, n_features,
       count(*) FILTER (line_no > 0 AND regexp_matches(line, '[^ \t\r]')) AS n_lines,
       count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (is_valid AND target = 1) AS n_true,
       n_valid > 0 AND n_valid = n_lines AS clean
FROM ${labelled_lines}
GROUP BY file_path, target_pos, n_features
