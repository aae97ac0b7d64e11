-- Each role's distance from the analyst role. No shortest way has more steps than there are edges.
WITH RECURSIVE ways(role_name, steps) AS (
    SELECT 'analyst', 0
    UNION
    SELECT e.role_name, steps + 1 FROM ways JOIN role_edges e ON e.inherits = ways.role_name
    WHERE steps < (SELECT count(*) FROM role_edges)
), totals AS (
    SELECT count(*) AS everything, count(*) FILTER (severity != 'MEDIUM') AS serious
    FROM {build_alerts}
)
SELECT role_name, steps AS steps_to_analyst, steps IS NOT NULL AS sees_fingerprints,
       (SELECT if(steps IS NULL, serious, everything) FROM totals) AS visible_alerts
FROM (SELECT DISTINCT role_name FROM {held_roles})
LEFT JOIN (SELECT role_name, min(steps) AS steps FROM ways GROUP BY ALL) USING (role_name)
