-- Hourly reanalysis cells, each variable the maximum over versions, renamed rnet, rterm, pblhera5.
SELECT valid_time, latitude, longitude, max(ssr) AS rnet, max(str) AS rterm, max(blh) AS pblhera5
FROM reanalysis_hourly GROUP BY valid_time, latitude, longitude
