-- The lowest-position candidate with any measurement in 2019-2023 serves each municipality.
WITH dim AS (
WITH d AS (
  SELECT DISTINCT
    CASE WHEN length(c) >= 7 THEN c ELSE lpad(c, 7, '0') END AS codigo_ibge,
    name_muni, abbrev_state
  FROM (SELECT regexp_replace(code_muni, '^\s+|\s+$', '', 'g') AS c, name_muni, abbrev_state
        FROM municipalities WHERE code_muni IS NOT NULL)
)
SELECT codigo_ibge, name_muni, abbrev_state,
       CAST(row_number() OVER (ORDER BY abbrev_state, name_muni, codigo_ibge) AS INTEGER) AS ordinal
FROM d
), cat AS (
SELECT cd_station,
  CASE WHEN split_part(cd_wsi, '-', 4) <> '' THEN substr(split_part(cd_wsi, '-', 4), 1, 7) END AS ibge_code,
  CASE lower(strip_accents(regexp_replace(tp_station, '^\s+|\s+$', '', 'g')))
    WHEN 'automatica' THEN 'Automatic' WHEN 'convencional' THEN 'Conventional'
    ELSE regexp_replace(tp_station, '^\s+|\s+$', '', 'g') END AS tp,
  latitude, longitude, dt_inicio_operacao, dt_fim_operacao
FROM weather_stations
), codes AS (
  SELECT DISTINCT codigo_ibge FROM dim
), pairs AS (
  SELECT c.codigo_ibge, s.cd_station, s.tp, s.ibge_code = c.codigo_ibge AS exact
  FROM codes c JOIN cat s ON substr(s.ibge_code, 1, 6) = substr(c.codigo_ibge, 1, 6)
  WHERE s.ibge_code IS NOT NULL
), flagged AS (
  SELECT *, max(CAST(exact AS INTEGER)) OVER (PARTITION BY codigo_ibge) AS any_exact FROM pairs
), by_code AS (
  SELECT codigo_ibge, cd_station, CASE WHEN exact THEN 'exact' ELSE 'prefix' END AS match_kind,
    CASE WHEN tp = 'Automatic' THEN 0 ELSE 1 END AS automatic_first
  FROM flagged WHERE exact OR any_exact = 0
), cent AS (
WITH resolved AS (
WITH t AS (
  SELECT muni_file, name_muni,
    regexp_replace(code_muni, '^\s+|\s+$', '', 'g') AS attr,
    regexp_replace(sidecar_code, '^\s+|\s+$', '', 'g') AS side
  FROM municipalities
), c AS (
  SELECT muni_file, name_muni, attr, side,
    CASE WHEN side IS NOT NULL AND side <> '' THEN side ELSE attr END AS chosen
  FROM t
)
SELECT muni_file,
  CASE WHEN chosen IS NULL THEN NULL WHEN length(chosen) >= 7 THEN chosen ELSE lpad(chosen, 7, '0') END AS codigo_ibge,
  coalesce(attr IS NOT NULL AND side IS NOT NULL AND side <> '' AND attr <> side, false) AS disagree
FROM c
), parts AS (
  SELECT r.codigo_ibge, m.muni_file, unnest(m.polygons) AS p, generate_subscripts(m.polygons, 1) AS pi
  FROM municipalities m JOIN resolved r USING (muni_file) WHERE r.codigo_ibge IS NOT NULL
), pts AS (
  SELECT codigo_ibge, muni_file, pi, p.hole AS hole, unnest(p.ring) AS q, generate_subscripts(p.ring, 1) AS i,
    len(p.ring) AS n
  FROM parts
), edges AS (
  SELECT a.codigo_ibge, a.muni_file, a.pi, a.hole,
    a.q.lon AS x0, a.q.lat AS y0, b.q.lon AS x1, b.q.lat AS y1
  FROM pts a JOIN pts b ON a.muni_file = b.muni_file AND a.pi = b.pi
    AND b.i = CASE WHEN a.i = a.n THEN 1 ELSE a.i + 1 END
), rings AS (
  SELECT codigo_ibge, muni_file, pi, any_value(hole) AS hole,
    sum(x0 * y1 - x1 * y0) AS a2,
    sum((x0 + x1) * (x0 * y1 - x1 * y0)) AS cx6,
    sum((y0 + y1) * (x0 * y1 - x1 * y0)) AS cy6
  FROM edges GROUP BY codigo_ibge, muni_file, pi
), weighted AS (
  SELECT codigo_ibge, (CASE WHEN hole THEN -1 ELSE 1 END) * sign(a2) AS w, a2, cx6, cy6 FROM rings
)
SELECT codigo_ibge, sum(w * cx6 / 6) / sum(w * a2 / 2) AS lon, sum(w * cy6 / 6) / sum(w * a2 / 2) AS lat
FROM weighted GROUP BY codigo_ibge
), near_pairs AS (
  SELECT c.codigo_ibge, s.cd_station, sqrt(pow(s.latitude - c.lat, 2) + pow(s.longitude - c.lon, 2)) AS distance,
    s.tp = 'Automatic' AS auto
  FROM cent c CROSS JOIN cat s
), near_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY codigo_ibge ORDER BY auto DESC, distance, cd_station) AS rank
  FROM near_pairs WHERE distance <= 2.0
), nearest AS (
  SELECT codigo_ibge, cd_station, distance, CAST(rank AS INTEGER) AS rank FROM near_ranked WHERE rank <= 10
), listed AS (
  SELECT codigo_ibge, cd_station, 0 AS list,
    row_number() OVER (PARTITION BY codigo_ibge ORDER BY automatic_first, cd_station) AS pos
  FROM by_code
  UNION ALL SELECT codigo_ibge, cd_station, 1 AS list, rank AS pos FROM nearest
), first_seen AS (
  SELECT codigo_ibge, cd_station, min(list * 100000 + pos) AS k FROM listed GROUP BY 1, 2
), operating AS (
  SELECT cd_station FROM weather_stations
  WHERE (dt_inicio_operacao IS NULL OR dt_inicio_operacao <= DATE '2023-12-31')
    AND (dt_fim_operacao IS NULL OR dt_fim_operacao >= DATE '2019-01-01')
), candidates AS (
  SELECT f.codigo_ibge, f.cd_station,
    CAST(row_number() OVER (PARTITION BY f.codigo_ibge ORDER BY f.k) AS INTEGER) AS position
  FROM first_seen f JOIN operating o USING (cd_station)
), daily AS (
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
), with_data AS (
  SELECT DISTINCT station_code AS cd_station FROM daily
  WHERE date BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
    AND (globalradiation_max IS NOT NULL OR precipitation_sum IS NOT NULL OR temperature_max IS NOT NULL
         OR temperature_min IS NOT NULL OR temperature_mea IS NOT NULL OR humidity_min IS NOT NULL
         OR humidity_mea IS NOT NULL OR wind_mea IS NOT NULL)
), serving AS (
  SELECT codigo_ibge, arg_min(cd_station, position) AS cd_station, min(position) AS position
  FROM candidates JOIN with_data USING (cd_station) GROUP BY codigo_ibge
)
SELECT * FROM serving
