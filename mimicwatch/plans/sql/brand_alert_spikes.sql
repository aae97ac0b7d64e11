-- Days with at least five domains and twice the mean of the week before.
WITH daily AS (
    SELECT brand_name, seen_at::DATE AS seen_date, count(DISTINCT domain) AS domains
    FROM {build_alerts} WHERE seen_at IS NOT NULL GROUP BY ALL
)
SELECT d.brand_name, d.seen_date, d.domains, coalesce(sum(p.domains), 0)::BIGINT AS prior_total,
       7 * d.domains / nullif(prior_total, 0) AS ratio
FROM daily d LEFT JOIN daily p ON p.brand_name = d.brand_name
    AND d.seen_date - p.seen_date BETWEEN 1 AND 7
GROUP BY 1, 2, 3
HAVING d.domains >= 5 AND 7 * d.domains >= 2 * prior_total
