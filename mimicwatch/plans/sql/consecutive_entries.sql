-- Each log's entries from its start to its size or its first missing index.
SELECT *
FROM (SELECT DISTINCT * FROM log_entries) JOIN {log_starts} USING (log_url)
WHERE entry_index >= start_index AND entry_index < tree_size
QUALIFY entry_index = start_index + row_number() OVER (PARTITION BY log_url
    ORDER BY entry_index) - 1
