-- Every report that fails validation.
SELECT * EXCLUDE (source_file, valid) FROM reports WHERE NOT valid
