-- The cursors before and after one cycle.
SELECT log_url,
       old.next_index AS previous_index,
       coalesce(entries, 0) AS received,
       coalesce(start_index + coalesce(entries, 0), old.next_index) AS next_index
FROM {log_starts}
LEFT JOIN (SELECT log_url, count(*) AS entries FROM {entry_scan} GROUP BY ALL) USING (log_url)
FULL JOIN log_cursors old USING (log_url)
