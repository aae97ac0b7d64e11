-- Arrivals per log and hour. Kept messages are listed a second time, to be counted apart.
SELECT log_name, date_trunc('hour', received_at) AS hour_start,
       count(*) FILTER (NOT is_kept) AS messages,
       count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (NOT is_kept AND seen_at IS NULL) AS undated,
       count(*) FILTER (received_at > seen_at + INTERVAL 1 HOUR) AS late
FROM (
    SELECT log_name, received_at, seen_at, false AS is_kept FROM {typed_messages}
    UNION ALL
    SELECT log_name, received_at, NULL, true FROM {prefilter_certificates}
)
GROUP BY ALL
