-- The entries that one cycle receives.
SELECT log_url, entry_index, log_name, leaf_input, extra_data
FROM {consecutive_entries}
WHERE entry_index < start_index + 5000
