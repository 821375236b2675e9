WITH data_side AS (
    SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY line_no) - 1 AS row_pos,
           line_no AS data_line_no, line AS data_line
    FROM (SELECT DISTINCT * FROM feed_lines WHERE regexp_matches(line, '[^ \t\r]'))
), label_side AS (
    SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY line_no) - 1 AS row_pos,
           line_no AS label_line_no, line AS label_line
    FROM (SELECT DISTINCT * FROM feed_labels WHERE regexp_matches(line, '[^ \t\r]'))
)
SELECT * FROM data_side FULL JOIN label_side USING (feed_id, row_pos)
