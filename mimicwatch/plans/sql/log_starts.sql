-- Each log that has a size, and the index it is read from.
SELECT log_url, tree_size, coalesce(next_index, greatest(0, tree_size - 20000)) AS start_index
FROM (SELECT log_url, max(tree_size) AS tree_size FROM log_heads WHERE reachable GROUP BY ALL)
LEFT JOIN log_cursors USING (log_url)
WHERE tree_size IS NOT NULL
