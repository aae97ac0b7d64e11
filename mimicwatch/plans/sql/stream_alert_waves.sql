-- A brand's hits, split wherever more than half an hour passes.
WITH paused AS (
    SELECT *, epoch(seen_at) - lag(epoch(seen_at)) OVER (PARTITION BY brand_name ORDER BY seen_at)
        AS pause
    FROM {alerting_sightings}
    WHERE seen_at IS NOT NULL
)
SELECT brand_name, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at, count(*) AS hits,
       count(DISTINCT domain) AS domains, max(threat_score) AS max_score
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY brand_name ORDER BY seen_at)
    AS wave FROM paused)
GROUP BY brand_name, wave
