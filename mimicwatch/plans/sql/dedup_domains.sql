-- The earliest sighting of each name on each certificate.
SELECT * EXCLUDE (received_at, place) FROM {ranked_sightings} WHERE place = 1
