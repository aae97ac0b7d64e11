-- Each hit counts in the four windows that start in the hour up to it.
SELECT time_bucket(INTERVAL 15 MINUTES, seen_at) - to_minutes(earlier) AS window_start, brand_name,
       count(*) AS hits, count(*) FILTER (severity = 'CRITICAL') AS critical_hits,
       max(threat_score) AS max_score
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier
    FROM {alerting_sightings} WHERE seen_at IS NOT NULL)
GROUP BY ALL
