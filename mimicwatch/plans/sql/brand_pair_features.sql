-- The features of the domains that no brand owns.
SELECT * EXCLUDE (folded) FROM {resemblances} ANTI JOIN {allowlist_covers} USING (domain)
