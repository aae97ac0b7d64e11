-- Certificates that alert for two brands or more.
SELECT cert_sha256, list_sort(list(DISTINCT brand_name)) AS brand_names,
       count(DISTINCT domain) AS alerted_domains, total_domains,
       max(threat_score) AS max_score, min(seen_at) AS first_seen_at
FROM {build_alerts}
JOIN (SELECT cert_sha256, count(*) AS total_domains
    FROM {dedup_domains} GROUP BY ALL) USING (cert_sha256)
GROUP BY cert_sha256, total_domains
HAVING count(DISTINCT brand_name) >= 2
