-- The next cycle's range of each log that has something new.
SELECT log_url, start_index, least(tree_size, start_index + 5000) AS end_index, tree_size
FROM {log_starts}
WHERE start_index < tree_size
