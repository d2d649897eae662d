-- Daily net radiation statistics per cell after converting hourly values from J/m2 to MJ/m2.
WITH hours AS (
  SELECT valid_time, latitude, longitude, max(ssr) / 1e6 AS rnet
  FROM reanalysis_hourly GROUP BY valid_time, latitude, longitude
)
SELECT CAST(valid_time AS DATE) AS date, latitude, longitude,
  max(rnet) AS rnet_max, min(rnet) AS rnet_min, avg(rnet) AS rnet_mea
FROM hours GROUP BY 1, 2, 3
