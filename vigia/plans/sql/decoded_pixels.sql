-- Pixel values with the fill value 9.96921e36 and NaN turned to null.
SELECT granule_id, latitude, longitude,
  CASE WHEN column_value <> 9.96921e36 AND NOT isnan(column_value) THEN column_value END AS value
FROM swath_pixels
