-- The scores of the domains that no brand owns.
FROM {scored_resemblances} ANTI JOIN {allowlist_covers} USING (domain)
