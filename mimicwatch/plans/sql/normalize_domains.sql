-- One row per name of each message.
SELECT * EXCLUDE (received_at) FROM {sightings}
