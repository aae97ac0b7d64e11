-- The newest alert of each domain and brand, worst first.
SELECT severity, attack_type, domain, brand_name, threat_score, issuer, seen_at
FROM (SELECT DISTINCT ON (domain, brand_name) * FROM {build_alerts}
    ORDER BY seen_at DESC NULLS LAST, cert_sha256)
ORDER BY threat_score DESC, seen_at DESC NULLS LAST
