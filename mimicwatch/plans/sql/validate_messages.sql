-- The faulty messages, with every reason that applies.
SELECT sha256, log_name, received_at, list_filter([
    CASE WHEN sha256 IS NULL OR NOT regexp_full_match(sha256,
        '[0-9a-f]{64}') THEN 'fingerprint' END,
    CASE WHEN coalesce(len(all_domains), 0) = 0
           OR len([n FOR n IN all_domains IF n IS NULL OR NOT contains(n,
               '.')]) > 0 THEN 'names' END,
    CASE WHEN coalesce(issuer, '') = '' THEN 'issuer' END,
    CASE WHEN not_before IS NULL OR not_after IS NULL OR not_after < not_before THEN 'validity' END,
    CASE WHEN seen IS NULL OR round(seen) NOT BETWEEN -62135596800 AND 253402300799 THEN 'seen' END,
    CASE WHEN coalesce(log_name, '') = '' THEN 'log' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM cert_messages
WHERE len(reasons) > 0
