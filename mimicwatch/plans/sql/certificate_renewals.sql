-- Each certificate of a domain against the one before.
SELECT domain, cert_sha256, row_number() OVER in_order AS position, seen_at,
       lag(cert_sha256) OVER in_order AS previous_sha256,
       date_diff('second', lag(seen_at) OVER in_order, seen_at) AS gap_seconds,
       issuer IS DISTINCT FROM lag(issuer) OVER in_order AS issuer_changed,
       count(*) OVER (PARTITION BY domain ORDER BY seen_at RANGE INTERVAL 24 HOURS PRECEDING)
           AS recent_certificates
FROM {dedup_domains}
WHERE cert_sha256 IS NOT NULL AND seen_at IS NOT NULL
WINDOW in_order AS (PARTITION BY domain ORDER BY seen_at, cert_sha256)
QUALIFY position > 1
