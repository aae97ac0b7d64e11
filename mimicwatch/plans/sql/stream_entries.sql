-- What each log has delivered once no cycle brings anything more.
SELECT log_url, s.start_index,
       count(entry_index) AS entries,
       sum(coalesce(length(leaf_input), 0) + coalesce(length(extra_data), 0))::BIGINT
           AS text_length,
       s.start_index + count(entry_index) AS next_index
FROM {log_starts} s LEFT JOIN {consecutive_entries} USING (log_url)
GROUP BY log_url, s.start_index
