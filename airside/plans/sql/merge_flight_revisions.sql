-- The cleaned flights after all revisions.
SELECT * EXCLUDE (day) FROM merged
