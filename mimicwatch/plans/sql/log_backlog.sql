-- Poll results and backlog per log.
SELECT log_url, coalesce(polls, 0) AS polls, coalesce(failed, 0) AS failed_polls, tree_size,
       next_index,
       CASE WHEN tree_size < start_index THEN 0 ELSE tree_size - start_index END AS backlog,
       ceil(backlog / 5000)::BIGINT AS cycles_needed
FROM (
    SELECT log_url, count(*) AS polls,
           count(*) FILTER (NOT reachable OR tree_size IS NULL) AS failed
    FROM log_heads GROUP BY ALL
)
LEFT JOIN {log_starts} USING (log_url)
FULL JOIN log_cursors USING (log_url)
