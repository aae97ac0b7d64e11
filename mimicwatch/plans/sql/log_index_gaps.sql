-- The runs of missing indexes inside each log.
SELECT log_url, entry_index + 1 AS start_index,
       lead(entry_index) OVER (PARTITION BY log_url ORDER BY entry_index) AS end_index,
       end_index - start_index AS missing
FROM log_entries
QUALIFY missing > 0
