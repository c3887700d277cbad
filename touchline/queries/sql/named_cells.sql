-- uses: sound_lines
SELECT sound_lines.* EXCLUDE (cells), metric, cells[cell_no] AS cell,
       CASE WHEN regexp_full_match(cell, '[+-]?[0-9]{1,12}(\.[0-9]{1,6})?') THEN cell::DECIMAL(18, 6) END AS number
FROM sound_lines JOIN stat_columns USING (kind)
