-- The export for partners.
SELECT domain, brand_name, attack_type, threat_score, severity, seen_at, 'AMBER' AS tlp
FROM {build_alerts}
WHERE severity != 'MEDIUM'
