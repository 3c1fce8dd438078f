-- One typed, valid row per flight.
SELECT * FROM cleaned
