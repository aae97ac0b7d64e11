-- The sightings of each alerting pair.
SELECT domain, brand_name, count(*) AS hits, count(DISTINCT cert_sha256) AS certificates,
       count(DISTINCT ct_log) AS logs, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at
FROM {alerting_sightings}
GROUP BY ALL
