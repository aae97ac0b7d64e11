-- The messages with a passing name, and those names.
WITH listed AS (
    SELECT all_domains, unnest(all_domains) AS name, generate_subscripts(all_domains, 1) AS place
    FROM (SELECT DISTINCT all_domains FROM cert_messages)
), passing AS (
    SELECT all_domains, list(name ORDER BY place) AS hits
    FROM listed SEMI JOIN {candidate_names} USING (name)
    GROUP BY ALL
)
SELECT sha256, all_domains, issuer, not_before, not_after, seen, log_name, received_at, hits
FROM cert_messages JOIN passing USING (all_domains)
