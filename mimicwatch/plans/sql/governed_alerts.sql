-- The alerts through the eyes of each standard role.
WITH readers AS (
    SELECT reader_role, reader_role = 'analyst'
           OR reader_role IN (SELECT role_name FROM {held_roles} WHERE via_role = 'analyst')
               AS is_internal
    FROM (SELECT unnest(['admin', 'engineer', 'analyst', 'partner']) AS reader_role)
)
SELECT reader_role, alerts.* REPLACE (if(is_internal, cert_sha256, '***MASKED***') AS cert_sha256)
FROM readers JOIN {build_alerts} alerts ON is_internal OR severity != 'MEDIUM'
