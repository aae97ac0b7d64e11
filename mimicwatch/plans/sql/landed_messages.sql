-- The valid landing lines in the form of cert_messages.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM landing_lines
), picked AS (
    SELECT *,
           [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END
            FOR v IN json_extract(doc, ['$.data.leaf_cert.sha256', '$.data.leaf_cert.issuer.O',
                '$.data.source.name'])
           ] AS texts,
           [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::DOUBLE END
            FOR v IN json_extract(doc, ['$.data.leaf_cert.not_before', '$.data.leaf_cert.not_after',
                '$.data.seen'])
           ] AS numbers,
           doc -> '$.data.leaf_cert.all_domains' AS names
    FROM documents
    WHERE doc IS NOT NULL
)
SELECT file_name, line_no, landed_at AS received_at,
       texts[1] AS sha256, texts[2] AS issuer, texts[3] AS log_name,
       numbers[1] AS not_before, numbers[2] AS not_after, numbers[3] AS seen,
       CASE WHEN json_type(names) = 'ARRAY'
            THEN [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END FOR v IN json_extract(names,
                '$[*]')]
       END AS all_domains
FROM picked
