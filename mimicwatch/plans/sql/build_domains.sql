-- The domain table of all landing lines taken as one batch.
WITH cert_messages AS {landed_messages}
FROM {dedup_domains}
