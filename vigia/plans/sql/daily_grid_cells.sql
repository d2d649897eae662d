-- Daily max, min and mean of the version-collapsed hourly variables per grid cell.
WITH hours AS (
  SELECT valid_time, latitude, longitude, max(ssr) AS rnet, max(str) AS rterm, max(blh) AS pblhera5
  FROM reanalysis_hourly GROUP BY valid_time, latitude, longitude
)
SELECT CAST(valid_time AS DATE) AS date, latitude, longitude,
  max(rnet) AS rnet_max, min(rnet) AS rnet_min, avg(rnet) AS rnet_mea,
  max(rterm) AS rterm_max, min(rterm) AS rterm_min, avg(rterm) AS rterm_mea,
  max(pblhera5) AS pblhera5_max, min(pblhera5) AS pblhera5_min, avg(pblhera5) AS pblhera5_mea
FROM hours GROUP BY 1, 2, 3
