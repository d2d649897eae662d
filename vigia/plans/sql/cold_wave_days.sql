-- Cold-wave days per station: runs below the 19th percentile of Tmin with three days and the mean below the 2.5th.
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
), series AS (
  SELECT * FROM daily WHERE date BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
), thr AS (
  SELECT station_code, quantile_cont(temperature_min, 0.025) AS t1, quantile_cont(temperature_min, 0.19) AS t2
  FROM series GROUP BY station_code
), marked AS (
  SELECT s.station_code, s.date, s.temperature_min AS v, t.t1, t.t2,
    coalesce(s.temperature_min < t.t2, false) AS inrun
  FROM series s JOIN thr t USING (station_code)
), starts AS (
  SELECT *, CASE WHEN inrun AND NOT coalesce(lag(inrun) OVER (PARTITION BY station_code ORDER BY date), false)
                 THEN 1 ELSE 0 END AS st
  FROM marked
), runs AS (
  SELECT *, sum(st) OVER (PARTITION BY station_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM starts
), stats AS (
  SELECT station_code, run_id, count(*) AS len, sum(CAST(v < t1 AS INTEGER)) AS ext, avg(v) AS mean,
    min(v) AS peak, any_value(t1) AS t1
  FROM runs WHERE inrun GROUP BY station_code, run_id
)
SELECT r.station_code, r.date,
  CASE WHEN r.t1 IS NULL THEN NULL
       WHEN r.inrun AND s.len >= 3 AND s.ext >= 3 AND s.mean < s.t1 THEN 1 ELSE 0 END AS coldwave_has,
  CASE WHEN r.t1 IS NULL THEN NULL
       WHEN r.inrun AND s.len >= 3 AND s.ext >= 3 AND s.mean < s.t1 THEN CAST(s.len AS INTEGER) ELSE 0 END AS coldwaveduration_sum,
  CASE WHEN r.t1 IS NULL THEN NULL
       WHEN r.inrun AND s.len >= 3 AND s.ext >= 3 AND s.mean < s.t1
         THEN CASE WHEN s.peak = 0 THEN 0.0 ELSE s.len / s.peak END ELSE 0.0 END AS coldwaveintensity
FROM runs r LEFT JOIN stats s ON s.station_code = r.station_code AND s.run_id = r.run_id AND r.inrun
