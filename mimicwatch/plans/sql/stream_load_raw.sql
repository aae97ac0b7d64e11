-- Rows and certificates loaded from each landing file.
SELECT file_name, count(*) AS rows_loaded, count(DISTINCT sha256) AS certificates
FROM {landed_messages}
GROUP BY ALL
