-- Certificates of eight names or more whose Jaccard index is at least 0.7.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cert_sha256) AS size
    FROM {certificate_members} QUALIFY size >= 8
)
SELECT a.cert_sha256 AS sha256_a, b.cert_sha256 AS sha256_b, count(*) AS shared_domains,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.domain = b.domain AND a.cert_sha256 < b.cert_sha256
GROUP BY 1, 2, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
