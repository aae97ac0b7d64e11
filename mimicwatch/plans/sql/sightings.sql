-- One row per name of each message, with its time of arrival.
SELECT cert_sha256,
       regexp_replace(name, '^[*.]+', '') AS domain,
       coalesce(string_split(domain, '.')[-2], '') AS registered_sld,
       string_split(name, '.')[-1] AS tld,
       registered_sld.translate('0134578', 'oleastb').replace('rn', 'm') AS sld_norm,
       name[:2] = '*.' AS is_wildcard,
       issuer, not_before, not_after, seen_at, ct_log, received_at
FROM (SELECT *, lower(unnest(all_domains)) AS name FROM {typed_messages})
WHERE name IS NOT NULL
