-- The deduplicated names that no brand owns.
SELECT cert_sha256, domain, seen_at
FROM {dedup_domains} ANTI JOIN {allowlist_covers} USING (domain)
