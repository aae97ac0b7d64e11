-- The streamed queue ends up equal to the one computed at once.
FROM {triage_queue}
