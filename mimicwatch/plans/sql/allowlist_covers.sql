-- Each allowlisted domain with every entry, and its brand, that covers it.
SELECT domain, legit_domain, brand_name
FROM (SELECT DISTINCT domain FROM {sightings})
JOIN (SELECT DISTINCT brand_name, unnest(legit_domains) AS legit_domain FROM brands)
    ON ends_with('.' || domain, '.' || legit_domain) AND legit_domain != ''
