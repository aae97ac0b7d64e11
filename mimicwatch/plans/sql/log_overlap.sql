-- The certificates that two logs share.
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY log_name) AS certificates
    FROM (SELECT DISTINCT log_name, sha256 FROM cert_messages WHERE sha256 IS NOT NULL)
)
SELECT a.log_name AS log_a, b.log_name AS log_b,
       a.certificates AS certificates_a, b.certificates AS certificates_b, count(*) AS shared,
       count(*) / (a.certificates + b.certificates - count(*)) AS jaccard
FROM seen a JOIN seen b ON a.sha256 = b.sha256 AND a.log_name < b.log_name
GROUP BY 1, 2, 3, 4
