-- The pollutant table written as a source: its rows, plus an all-null 2019-2023 calendar for municipalities without rows.
WITH nearest AS (
WITH regions AS (
  SELECT CASE WHEN length(c) >= 7 THEN c ELSE lpad(c, 7, '0') END AS codigo_ibge, muni_file, polygons
  FROM (SELECT regexp_replace(code_muni, '^\s+|\s+$', '', 'g') AS c, muni_file, polygons
        FROM municipalities WHERE code_muni IS NOT NULL AND abbrev_state = 'SP')
), parts AS (
  SELECT codigo_ibge, muni_file, unnest(polygons) AS p, generate_subscripts(polygons, 1) AS pi FROM regions
), pts AS (
  SELECT codigo_ibge, muni_file, pi, p.hole AS hole,
    6378137.0 * radians(q.lon) AS x, 6378137.0 * ln(tan(pi() / 4 + radians(q.lat) / 2)) AS y, i, n
  FROM (SELECT codigo_ibge, muni_file, pi, p, unnest(p.ring) AS q, generate_subscripts(p.ring, 1) AS i,
          len(p.ring) AS n FROM parts)
), edges AS (
  SELECT a.codigo_ibge, a.muni_file, a.pi, a.hole, a.x AS x0, a.y AS y0, b.x AS x1, b.y AS y1
  FROM pts a JOIN pts b ON a.muni_file = b.muni_file AND a.pi = b.pi
    AND b.i = CASE WHEN a.i = a.n THEN 1 ELSE a.i + 1 END
), rings AS (
  SELECT codigo_ibge, muni_file, pi, any_value(hole) AS hole, sum(x0 * y1 - x1 * y0) AS a2,
    sum((x0 + x1) * (x0 * y1 - x1 * y0)) AS cx6, sum((y0 + y1) * (x0 * y1 - x1 * y0)) AS cy6
  FROM edges GROUP BY 1, 2, 3
), files AS (
  SELECT codigo_ibge, muni_file,
    sum((CASE WHEN hole THEN -1 ELSE 1 END) * sign(a2) * cx6 / 6) / sum((CASE WHEN hole THEN -1 ELSE 1 END) * sign(a2) * a2 / 2) AS x,
    sum((CASE WHEN hole THEN -1 ELSE 1 END) * sign(a2) * cy6 / 6) / sum((CASE WHEN hole THEN -1 ELSE 1 END) * sign(a2) * a2 / 2) AS y
  FROM rings GROUP BY 1, 2
), monitors AS (
  SELECT code, 6378137.0 * radians(lon) AS tx, 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) AS ty
  FROM air_monitors
), pairs AS (
  SELECT f.codigo_ibge, m.code, sqrt(pow(m.tx - f.x, 2) + pow(m.ty - f.y, 2)) AS d
  FROM files f CROSS JOIN monitors m
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY codigo_ibge ORDER BY d, code) AS rn FROM pairs
)
SELECT codigo_ibge, code, d AS distance_m FROM ranked WHERE rn = 1
), merged AS (
WITH parsed AS (
  SELECT page_id, monitor_code, pollutant, fetched_at,
    list_transform(regexp_extract_all(html, '(?is)<table[^>]*>(.*?)</table>', 1),
      lambda t: list_transform(regexp_extract_all(t, '(?is)<tr[^>]*>(.*?)</tr>', 1),
        lambda r: list_transform(regexp_extract_all(r, '(?is)<t[dh][^>]*>(.*?)</t[dh]>', 1),
          lambda c: regexp_replace(replace(regexp_replace(c, '<[^>]+>', '', 'g'), '&nbsp;', ' '), '^\s+|\s+$', '', 'g')))) AS tables
  FROM qualar_pages
), chosen AS (
  SELECT page_id, monitor_code, pollutant, fetched_at,
    coalesce(
      list_filter(tables, lambda t: len(t) >= 2
        AND list_bool_or(list_transform(t[1], lambda c: contains(c, 'Data')))
        AND list_bool_or(list_transform(t[1], lambda c: contains(c, 'Hora')))
        AND list_bool_or(list_transform(t[1], lambda c: contains(c, 'Média Horária') OR contains(c, 'Concentração'))))[1],
      list_filter(tables, lambda t: len(t) >= 2)[1]) AS tbl
  FROM parsed
), located AS (
  SELECT page_id, monitor_code, pollutant, fetched_at, tbl, tbl[1] AS h,
    list_max(list_filter(list_transform(generate_series(1, len(tbl[1])),
      lambda i: CASE WHEN contains(tbl[1][i], 'Data') THEN i END), lambda x: x IS NOT NULL)) AS di,
    list_max(list_filter(list_transform(generate_series(1, len(tbl[1])),
      lambda i: CASE WHEN NOT contains(tbl[1][i], 'Data') AND contains(tbl[1][i], 'Hora') THEN i END), lambda x: x IS NOT NULL)) AS hi,
    coalesce(nullif(list_position(tbl[1], 'Média Horária'), 0), nullif(list_position(tbl[1], 'Concentração'), 0),
      list_min(list_filter(list_transform(generate_series(1, len(tbl[1])),
        lambda i: CASE WHEN contains(tbl[1][i], 'Média Horária') OR contains(tbl[1][i], 'Concentração') THEN i END),
        lambda x: x IS NOT NULL))) AS vi
  FROM chosen
  WHERE tbl IS NOT NULL
    AND NOT list_bool_or(list_transform(tbl[1], lambda c: contains(c, 'Nenhum Registro Encontrado')))
    AND NOT coalesce(list_bool_or(list_transform(tbl[2], lambda c: contains(c, 'Nenhum Registro Encontrado'))), false)
), positioned AS (
  SELECT page_id, monitor_code, pollutant, fetched_at, tbl,
    CASE WHEN di IS NOT NULL AND hi IS NOT NULL AND vi IS NOT NULL THEN di ELSE 5 END AS di,
    CASE WHEN di IS NOT NULL AND hi IS NOT NULL AND vi IS NOT NULL THEN hi ELSE 6 END AS hi,
    CASE WHEN di IS NOT NULL AND hi IS NOT NULL AND vi IS NOT NULL THEN vi ELSE 11 END AS vi
  FROM located
  WHERE (di IS NOT NULL AND hi IS NOT NULL AND vi IS NOT NULL) OR len(h) > 10
), cells AS (
  SELECT page_id, monitor_code, pollutant, fetched_at, di, hi, vi, unnest(tbl[2:]) AS row FROM positioned
), rows AS (
  SELECT page_id, monitor_code, pollutant, fetched_at,
    try_strptime(row[di] || ' ' || row[hi], '%d/%m/%Y %H:%M') AS measured_at, row[vi] AS raw
  FROM cells
)
, hourly AS (
SELECT page_id, monitor_code, pollutant, fetched_at, measured_at,
  CASE WHEN raw = '-' THEN NULL
       ELSE nullif(TRY_CAST(replace(raw, ',', '.') AS DOUBLE), 'NaN'::DOUBLE) END AS value
FROM rows WHERE measured_at IS NOT NULL
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY monitor_code, pollutant, measured_at
                               ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM hourly
), daily AS (
  SELECT monitor_code, pollutant, CAST(measured_at AS DATE) AS date,
    max(value) AS value_max, min(value) AS value_min, avg(value) AS value_mea
  FROM latest WHERE rn = 1 GROUP BY 1, 2, 3
)
SELECT monitor_code, date,
  max(CASE WHEN pollutant = 'MP10' THEN value_max END) AS pm10_max,
  max(CASE WHEN pollutant = 'MP10' THEN value_min END) AS pm10_min,
  max(CASE WHEN pollutant = 'MP10' THEN value_mea END) AS pm10_mea,
  max(CASE WHEN pollutant = 'MP2.5' THEN value_max END) AS pm25_max,
  max(CASE WHEN pollutant = 'MP2.5' THEN value_min END) AS pm25_min,
  max(CASE WHEN pollutant = 'MP2.5' THEN value_mea END) AS pm25_mea,
  max(CASE WHEN pollutant = 'NO' THEN value_max END) AS no_max,
  max(CASE WHEN pollutant = 'NO' THEN value_min END) AS no_min,
  max(CASE WHEN pollutant = 'NO' THEN value_mea END) AS no_mea,
  max(CASE WHEN pollutant = 'NO2' THEN value_max END) AS no2_max,
  max(CASE WHEN pollutant = 'NO2' THEN value_min END) AS no2_min,
  max(CASE WHEN pollutant = 'NO2' THEN value_mea END) AS no2_mea,
  max(CASE WHEN pollutant = 'NOx' THEN value_max END) AS nox_max,
  max(CASE WHEN pollutant = 'NOx' THEN value_min END) AS nox_min,
  max(CASE WHEN pollutant = 'NOx' THEN value_mea END) AS nox_mea,
  max(CASE WHEN pollutant = 'O3' THEN value_max END) AS o3_max,
  max(CASE WHEN pollutant = 'O3' THEN value_min END) AS o3_min,
  max(CASE WHEN pollutant = 'O3' THEN value_mea END) AS o3_mea,
  max(CASE WHEN pollutant = 'SO2' THEN value_max END) AS so2_max,
  max(CASE WHEN pollutant = 'SO2' THEN value_min END) AS so2_min,
  max(CASE WHEN pollutant = 'SO2' THEN value_mea END) AS so2_mea
FROM daily GROUP BY monitor_code, date
), dim AS (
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
), sp AS (
  SELECT DISTINCT codigo_ibge FROM (SELECT codigo_ibge, min(abbrev_state) AS uf FROM dim GROUP BY codigo_ibge) WHERE uf = 'SP'
), spine AS (
  SELECT s.codigo_ibge, n.code, CAST(g.d AS DATE) AS date
  FROM sp s LEFT JOIN nearest n USING (codigo_ibge),
       generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY) AS g(d)
), job AS (
  SELECT s.codigo_ibge, s.date, s.code, m.pm10_max, m.pm10_min, m.pm10_mea, m.pm25_max, m.pm25_min, m.pm25_mea, m.no_max, m.no_min, m.no_mea, m.no2_max, m.no2_min, m.no2_mea, m.nox_max, m.nox_min, m.nox_mea, m.o3_max, m.o3_min, m.o3_mea, m.so2_max, m.so2_min, m.so2_mea
  FROM spine s LEFT JOIN merged m ON m.monitor_code = s.code AND m.date = s.date
), others AS (
  SELECT c.codigo_ibge, CAST(g.d AS DATE) AS date
  FROM (SELECT DISTINCT codigo_ibge FROM dim WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM job)) c,
       generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY) AS g(d)
)
SELECT * FROM job
UNION ALL
SELECT codigo_ibge, date, CAST(NULL AS BIGINT) AS code, CAST(NULL AS DOUBLE) AS pm10_max, CAST(NULL AS DOUBLE) AS pm10_min, CAST(NULL AS DOUBLE) AS pm10_mea, CAST(NULL AS DOUBLE) AS pm25_max, CAST(NULL AS DOUBLE) AS pm25_min, CAST(NULL AS DOUBLE) AS pm25_mea, CAST(NULL AS DOUBLE) AS no_max, CAST(NULL AS DOUBLE) AS no_min, CAST(NULL AS DOUBLE) AS no_mea, CAST(NULL AS DOUBLE) AS no2_max, CAST(NULL AS DOUBLE) AS no2_min, CAST(NULL AS DOUBLE) AS no2_mea, CAST(NULL AS DOUBLE) AS nox_max, CAST(NULL AS DOUBLE) AS nox_min, CAST(NULL AS DOUBLE) AS nox_mea, CAST(NULL AS DOUBLE) AS o3_max, CAST(NULL AS DOUBLE) AS o3_min, CAST(NULL AS DOUBLE) AS o3_mea, CAST(NULL AS DOUBLE) AS so2_max, CAST(NULL AS DOUBLE) AS so2_min, CAST(NULL AS DOUBLE) AS so2_mea
FROM others
