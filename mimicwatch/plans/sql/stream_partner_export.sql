-- The feed of the early files under each watchlist, then that of all files under the revised one.
WITH early_lines AS (FROM landing_lines WHERE landed_at < TIMESTAMP '2025-03-24')
SELECT *, 'AMBER' AS tlp
FROM (
    SELECT 1 AS phase, *
    FROM (WITH landing_lines AS (FROM early_lines) FROM {stream_landing_to_feed})
    UNION ALL
    SELECT 2, *
    FROM (WITH landing_lines AS (FROM early_lines), brands AS (FROM brands_revised)
        FROM {stream_landing_to_feed})
    UNION ALL
    SELECT 3, * FROM (WITH brands AS (FROM brands_revised) FROM {stream_landing_to_feed})
)
