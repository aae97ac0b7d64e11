-- The latest decisive verdict on each domain.
SELECT lower(domain) AS domain, last(verdict ORDER BY decided_at, verdict_id) AS label,
       max(decided_at) AS decided_at, count(*) AS decisions, count(DISTINCT verdict) = 2 AS disputed
FROM verdicts
WHERE verdict IN ('phishing', 'benign')
GROUP BY ALL
