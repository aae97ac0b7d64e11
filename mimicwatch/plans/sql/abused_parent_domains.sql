-- Parents with at least three alerting domains.
SELECT regexp_extract(domain, '([^.]*\.)?[^.]*$') AS parent, count(DISTINCT domain) AS domains,
       count(DISTINCT p.domain) AS alerted_domains, count(DISTINCT brand_name) AS brands_targeted,
       alerted_domains / domains AS alerted_share, max(threat_score) AS max_score
FROM {sightings} LEFT JOIN {alerting_pairs} p USING (domain)
GROUP BY parent
HAVING alerted_domains >= 3
