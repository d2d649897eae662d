-- Hourly heat index in Celsius: air temperature below 80 F as is, else the Rothfusz polynomial.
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
)
SELECT station_code, dt_medicao, hour,
  CASE WHEN tem_ins IS NOT NULL AND umd_ins IS NOT NULL THEN
    (CASE WHEN tem_ins * 1.8 + 32 < 80 THEN tem_ins * 1.8 + 32 ELSE
      -42.379 + 2.04901523 * (tem_ins * 1.8 + 32) + 10.14333127 * umd_ins
      - 0.22475541 * (tem_ins * 1.8 + 32) * umd_ins - 0.00683783 * (tem_ins * 1.8 + 32) * (tem_ins * 1.8 + 32)
      - 0.05481717 * umd_ins * umd_ins + 0.00122874 * (tem_ins * 1.8 + 32) * (tem_ins * 1.8 + 32) * umd_ins
      + 0.00085282 * (tem_ins * 1.8 + 32) * umd_ins * umd_ins
      - 0.00000199 * (tem_ins * 1.8 + 32) * (tem_ins * 1.8 + 32) * umd_ins * umd_ins END - 32) / 1.8 END AS heat_index
FROM typed
