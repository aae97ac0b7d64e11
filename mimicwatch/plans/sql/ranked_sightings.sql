-- Sightings numbered within their certificate and domain, the one to keep first.
SELECT *, row_number() OVER (
    PARTITION BY cert_sha256, domain
    ORDER BY seen_at, NOT is_wildcard, ct_log, issuer, not_before, not_after, tld
) AS place
FROM {sightings}
