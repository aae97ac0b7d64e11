-- The distinct names on each known certificate.
SELECT DISTINCT cert_sha256, domain FROM {sightings} WHERE cert_sha256 IS NOT NULL
