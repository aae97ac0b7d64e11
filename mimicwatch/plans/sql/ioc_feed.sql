-- The indicator feed of an analyst and of a partner.
SELECT reader_role, domain, brand_name, attack_type, threat_score, severity, seen_at
FROM {governed_alerts}
WHERE reader_role IN ('analyst', 'partner')
