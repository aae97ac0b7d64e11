-- The serious alerts of the landing lines taken a minute at a time.
SELECT domain, brand_name, attack_type, threat_score, severity, seen_at
FROM {stream_domains} JOIN (WITH cert_messages AS {landed_messages}
    FROM {alerting_pairs}) USING (domain)
WHERE severity != 'MEDIUM'
