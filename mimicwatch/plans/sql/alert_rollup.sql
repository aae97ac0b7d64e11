-- Alert figures at four grains.
SELECT (3 - grouping(brand_name) - grouping(seen_date) - grouping(attack_type))::INT AS grain,
       brand_name, seen_date, attack_type,
       count(*) AS alerts, count(DISTINCT domain) AS domains,
       count(DISTINCT cert_sha256) AS certificates,
       count(*) FILTER (severity = 'CRITICAL') AS critical, avg(threat_score) AS mean_score
FROM (SELECT *, seen_at::DATE AS seen_date FROM {build_alerts})
GROUP BY ROLLUP (brand_name, seen_date, attack_type)
