-- An issuer's first week below an allowlist entry that had ten certificates per earlier issuer.
WITH certificates AS (
    SELECT DISTINCT ON (legit_domain, cert_sha256)
           legit_domain, trim(issuer, ' ') AS issuer, cert_sha256, seen_at
    FROM {sightings}
    JOIN (
        SELECT domain, arg_max(legit_domain, length(legit_domain)) AS legit_domain
        FROM {allowlist_covers} GROUP BY domain
    ) USING (domain)
    WHERE trim(issuer, ' ') != '' AND cert_sha256 IS NOT NULL AND seen_at IS NOT NULL
    ORDER BY seen_at, 2
), dated AS (
    SELECT *, min(seen_at) OVER (PARTITION BY legit_domain, issuer) AS debut FROM certificates
)
SELECT dated.* EXCLUDE debut, count(*) AS earlier_certificates,
       count(DISTINCT earlier.issuer) AS earlier_issuers
FROM dated
JOIN certificates earlier ON earlier.legit_domain = dated.legit_domain AND earlier.seen_at < debut
WHERE dated.seen_at < debut + INTERVAL 7 DAY
GROUP BY ALL
HAVING earlier_certificates >= 10 * earlier_issuers
