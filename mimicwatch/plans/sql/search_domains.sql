-- Two weeks of domains that contain a brand's token.
SELECT needle, cert_sha256, domain, issuer, seen_at
FROM {dedup_domains} JOIN (SELECT DISTINCT brand_token AS needle FROM brands)
    ON contains(domain, needle)
WHERE seen_at::DATE BETWEEN DATE '2025-03-10' AND DATE '2025-03-23'
