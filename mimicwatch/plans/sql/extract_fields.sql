-- The typed fields of each valid landing line.
WITH cert_messages AS {landed_messages}
SELECT file_name, line_no, cert_sha256, issuer, not_before, not_after, seen_at, ct_log, all_domains
FROM {typed_messages}
