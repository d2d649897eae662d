-- Weekly measures per station, weeks ending Sunday, empty weeks kept with zero precipitation.
WITH daily AS (
WITH typed AS (
WITH t AS (
  SELECT *, replace(regexp_replace(data, '^\s+|\s+$', '', 'g'), '/', '-') AS dtext FROM station_readings
)
SELECT station_code,
  CASE WHEN regexp_full_match(dtext, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(dtext, '%Y-%m-%d') AS DATE) END AS dt_medicao,
  CASE WHEN regexp_matches(hora_utc, '^[0-9]{2}') AND CAST(substr(hora_utc, 1, 2) AS INTEGER) <= 23
       THEN CAST(substr(hora_utc, 1, 2) AS INTEGER) END AS hour,
  nullif(TRY_CAST(replace(regexp_replace(rad_glo, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE), 'NaN'::DOUBLE) AS rad_glo,
  nullif(TRY_CAST(replace(regexp_replace(chuva, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE), 'NaN'::DOUBLE) AS chuva,
  nullif(TRY_CAST(replace(regexp_replace(tem_max, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE), 'NaN'::DOUBLE) AS tem_max,
  nullif(TRY_CAST(replace(regexp_replace(tem_min, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE), 'NaN'::DOUBLE) AS tem_min,
  nullif(TRY_CAST(replace(regexp_replace(tem_ins, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE), 'NaN'::DOUBLE) AS tem_ins,
  nullif(TRY_CAST(replace(regexp_replace(umd_min, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE), 'NaN'::DOUBLE) AS umd_min,
  nullif(TRY_CAST(replace(regexp_replace(umd_ins, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE), 'NaN'::DOUBLE) AS umd_ins,
  nullif(TRY_CAST(replace(regexp_replace(ven_vel, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE), 'NaN'::DOUBLE) AS ven_vel
FROM t
), hourly AS (
  SELECT *, CASE WHEN tem_ins IS NOT NULL AND umd_ins IS NOT NULL THEN
    (CASE WHEN tem_ins * 1.8 + 32 < 80 THEN tem_ins * 1.8 + 32 ELSE
      -42.379 + 2.04901523 * (tem_ins * 1.8 + 32) + 10.14333127 * umd_ins
      - 0.22475541 * (tem_ins * 1.8 + 32) * umd_ins - 0.00683783 * (tem_ins * 1.8 + 32) * (tem_ins * 1.8 + 32)
      - 0.05481717 * umd_ins * umd_ins + 0.00122874 * (tem_ins * 1.8 + 32) * (tem_ins * 1.8 + 32) * umd_ins
      + 0.00085282 * (tem_ins * 1.8 + 32) * umd_ins * umd_ins
      - 0.00000199 * (tem_ins * 1.8 + 32) * (tem_ins * 1.8 + 32) * umd_ins * umd_ins END - 32) / 1.8 END AS heat_index FROM typed WHERE dt_medicao IS NOT NULL
)
SELECT station_code, dt_medicao AS date,
  max(rad_glo) / 1000 AS globalradiation_max, min(rad_glo) / 1000 AS globalradiation_min,
  avg(rad_glo) / 1000 AS globalradiation_mea, sum(chuva) AS precipitation_sum,
  max(tem_max) AS temperature_max, min(tem_min) AS temperature_min, avg(tem_ins) AS temperature_mea,
  min(umd_min) AS humidity_min, avg(umd_ins) AS humidity_mea, avg(ven_vel) AS wind_mea,
  max(heat_index) AS heatindex_max, min(heat_index) AS heatindex_min, avg(heat_index) AS heatindex_mea
FROM hourly GROUP BY station_code, dt_medicao
), weekly AS (
  SELECT station_code, CAST(date + ((7 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week_end,
    max(globalradiation_max) AS globalradiation_max, sum(precipitation_sum) AS precipitation_sum,
    max(temperature_max) AS temperature_max, min(temperature_min) AS temperature_min,
    avg(temperature_mea) AS temperature_mea, min(humidity_min) AS humidity_min,
    avg(humidity_mea) AS humidity_mea, avg(wind_mea) AS wind_mea, max(heatindex_max) AS heatindex_max
  FROM daily GROUP BY 1, 2
), spine AS (
  SELECT station_code, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM weekly GROUP BY station_code
)
SELECT s.station_code, s.week_end, w.globalradiation_max, coalesce(w.precipitation_sum, 0.0) AS precipitation_sum,
  w.temperature_max, w.temperature_min, w.temperature_mea, w.humidity_min, w.humidity_mea, w.wind_mea,
  w.heatindex_max
FROM spine s LEFT JOIN weekly w ON w.station_code = s.station_code AND w.week_end = s.week_end
