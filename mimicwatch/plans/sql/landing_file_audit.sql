-- What becomes of the lines of each landing file.
WITH lines AS (
    SELECT l.*, m.line_no IS NOT NULL AS loaded, trim(line, ' ' || chr(9)) = '' AS blank,
           coalesce(list_count(all_domains), 0) = 0 AS nameless,
           row_number() OVER (PARTITION BY line ORDER BY landed_at, file_name, line_no) > 1
               AS resent
    FROM landing_lines l LEFT JOIN {landed_messages} m USING (file_name, line_no)
)
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (loaded) AS loaded_lines,
       count(*) FILTER (NOT blank AND NOT loaded) AS bad_lines,
       min(line_no) FILTER (NOT blank AND NOT loaded) AS first_bad_line,
       count(*) FILTER (loaded AND nameless) AS nameless_lines,
       count(*) FILTER (loaded AND resent) AS resent_lines
FROM lines
GROUP BY ALL
