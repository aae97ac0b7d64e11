-- Innocent names and the alerting names on their certificates.
WITH members AS {certificate_members}, alerting AS (
    SELECT cert_sha256, domain AS neighbour, max(threat_score) AS score
    FROM members JOIN {alerting_pairs} USING (domain)
    GROUP BY ALL
)
SELECT domain, count(DISTINCT cert_sha256) AS certificates,
       count(DISTINCT alerting.cert_sha256) AS tainted_certificates,
       tainted_certificates / certificates AS tainted_share,
       count(DISTINCT neighbour) AS alerted_neighbours,
       first(neighbour ORDER BY score DESC NULLS LAST, neighbour) AS worst_neighbour
FROM members LEFT JOIN alerting USING (cert_sha256)
WHERE domain NOT IN (SELECT neighbour FROM alerting UNION SELECT domain FROM {allowlist_covers})
GROUP BY domain
HAVING alerted_neighbours > 0
