-- An alert per certificate, domain and brand.
SELECT domain, brand_name, cert_sha256, issuer, seen_at, not_before, tld,
       p.* EXCLUDE (domain, brand_name)
FROM {dedup_domains} JOIN {alerting_pairs} p USING (domain)
