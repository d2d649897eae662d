-- Decoded pixel values in Dobson units (mol/m2 times 2241.15).
SELECT granule_id, latitude, longitude,
  CASE WHEN column_value <> 9.96921e36 AND NOT isnan(column_value) THEN column_value * 2241.15 END AS dobson
FROM swath_pixels
