"""Reports, audits, threat hunting and models built on sightings, alerts and analyst verdicts."""
