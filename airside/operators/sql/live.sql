-- The records that are not malformed.
SELECT * EXCLUDE (payload, reason) FROM parsed WHERE reason IS NULL
