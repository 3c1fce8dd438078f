-- The cleaned flights with their derived columns.
SELECT * FROM enriched
