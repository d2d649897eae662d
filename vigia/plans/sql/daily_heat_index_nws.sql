-- Daily heat index from daily temperature and humidity by the simple formula and, above 80 F, the adjusted Rothfusz polynomial.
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
), inputs AS (
  SELECT station_code, date,
    temperature_max * 9 / 5 + 32 AS t1, coalesce(humidity_min, humidity_mea) AS r1,
    temperature_mea * 9 / 5 + 32 AS t2, humidity_mea AS r2
  FROM daily
), hi AS (
  SELECT station_code, date, t1, r1, t2, r2,
    0.5 * (t1 + 61.0 + (t1 - 68.0) * 1.2 + r1 * 0.094) AS s1,
    0.5 * (t2 + 61.0 + (t2 - 68.0) * 1.2 + r2 * 0.094) AS s2,
    -42.379 + 2.04901523 * t1 + 10.14333127 * r1 - 0.22475541 * t1 * r1 - 0.00683783 * t1 * t1
      - 0.05481717 * r1 * r1 + 0.00122874 * t1 * t1 * r1 + 0.00085282 * t1 * r1 * r1
      - 0.00000199 * t1 * t1 * r1 * r1 AS f1,
    -42.379 + 2.04901523 * t2 + 10.14333127 * r2 - 0.22475541 * t2 * r2 - 0.00683783 * t2 * t2
      - 0.05481717 * r2 * r2 + 0.00122874 * t2 * t2 * r2 + 0.00085282 * t2 * r2 * r2
      - 0.00000199 * t2 * t2 * r2 * r2 AS f2
  FROM inputs
)
SELECT station_code, date,
  (CASE WHEN s1 > 80 THEN
     CASE WHEN r1 < 13 AND t1 > 80 AND t1 < 112 THEN f1 - ((13 - r1) / 4) * sqrt((17 - abs(t1 - 95.0)) / 17)
          WHEN r1 > 85 AND t1 > 80 AND t1 < 87 THEN f1 + ((r1 - 85) / 10) * ((87 - t1) / 5)
          ELSE f1 END
   ELSE s1 END - 32) * 5 / 9 AS heatindex_max,
  CAST(NULL AS DOUBLE) AS heatindex_min,
  (CASE WHEN s2 > 80 THEN
     CASE WHEN r2 < 13 AND t2 > 80 AND t2 < 112 THEN f2 - ((13 - r2) / 4) * sqrt((17 - abs(t2 - 95.0)) / 17)
          WHEN r2 > 85 AND t2 > 80 AND t2 < 87 THEN f2 + ((r2 - 85) / 10) * ((87 - t2) / 5)
          ELSE f2 END
   ELSE s2 END - 32) * 5 / 9 AS heatindex_mea
FROM hi
