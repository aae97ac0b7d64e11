-- The alerts of the messages taken a day at a time.
SELECT received_at::DATE AS batch_date, domain, brand_name, cert_sha256, issuer, seen_at,
       not_before, tld,
       p.* EXCLUDE (domain, brand_name)
FROM {ranked_sightings} JOIN {alerting_pairs} p USING (domain)
QUALIFY place = min(place) OVER (PARTITION BY batch_date, cert_sha256, domain)
