-- Each raw line with spaces as commas, then '?' as spaces.
SELECT line_id, replace(replace(line, ' ', ','), '?', ' ') AS csv_line FROM record_lines
