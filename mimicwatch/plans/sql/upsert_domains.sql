-- All domains, compared with those of the first load alone.
WITH first_load AS (SELECT * FROM cert_messages WHERE received_at < TIMESTAMP '2025-03-24')
SELECT merged.*,
       CASE WHEN stored.domain IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM merged THEN 'replaced'
            ELSE 'unchanged' END AS outcome
FROM {dedup_domains} merged
LEFT JOIN (WITH cert_messages AS (FROM first_load) FROM {dedup_domains}) stored
    ON merged.domain = stored.domain AND merged.cert_sha256 IS NOT DISTINCT FROM stored.cert_sha256
