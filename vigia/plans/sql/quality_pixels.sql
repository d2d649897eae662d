-- Swath pixels whose quality score is strictly above 0.5 (O3) or 0.75 (NO2).
SELECT granule_id, product, latitude, longitude, qa_value, column_value
FROM swath_pixels
WHERE (product = 'O3' AND qa_value > 0.5) OR (product = 'NO2' AND qa_value > 0.75)
