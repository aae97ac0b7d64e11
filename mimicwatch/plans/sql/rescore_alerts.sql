-- The alerts under the revised watchlist, with their scores under the old.
SELECT new.*, old.threat_score AS previous_score
FROM (WITH brands AS (FROM brands_revised) FROM {build_alerts}) new
LEFT JOIN {build_alerts} old
    ON new.domain = old.domain AND new.brand_name = old.brand_name
    AND new.cert_sha256 IS NOT DISTINCT FROM old.cert_sha256
