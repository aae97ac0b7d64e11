-- The domain table of the landing lines taken a minute at a time.
WITH cert_messages AS {landed_messages}
SELECT date_trunc('minute', received_at) AS batch_minute, * EXCLUDE (received_at, place)
FROM {ranked_sightings}
QUALIFY place = min(place) OVER (PARTITION BY batch_minute, cert_sha256, domain)
