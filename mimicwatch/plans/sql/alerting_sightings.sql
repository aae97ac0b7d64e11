-- Every sighting, repeats included, with each brand it alerts for.
FROM {sightings} JOIN {alerting_pairs} USING (domain)
