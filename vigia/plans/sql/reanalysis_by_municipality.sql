-- Daily statistics of each municipality's nearest grid cell for every day of 2019-2023.
WITH cent AS (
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
), padded AS (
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
  SELECT r.codigo_ibge, unnest(m.polygons) AS p
  FROM municipalities m JOIN resolved r USING (muni_file) WHERE r.codigo_ibge IS NOT NULL
), pts AS (
  SELECT codigo_ibge, unnest(p.ring) AS q FROM parts WHERE NOT p.hole
)
SELECT codigo_ibge, max(q.lat) + 0.25 AS north, min(q.lon) - 0.25 AS west, min(q.lat) - 0.25 AS south, max(q.lon) + 0.25 AS east
FROM pts GROUP BY codigo_ibge
), cells AS (
  SELECT DISTINCT latitude, longitude FROM reanalysis_hourly
), pairs AS (
  SELECT b.codigo_ibge, c.latitude, c.longitude FROM padded b JOIN cells c
    ON c.latitude BETWEEN b.south AND b.north AND c.longitude BETWEEN b.west AND b.east
), lat_pick AS (
  SELECT p.codigo_ibge, p.latitude, row_number() OVER (PARTITION BY p.codigo_ibge ORDER BY abs(p.latitude - c.lat), p.latitude) AS rn
  FROM pairs p JOIN cent c USING (codigo_ibge)
), lon_pick AS (
  SELECT p.codigo_ibge, p.longitude, row_number() OVER (PARTITION BY p.codigo_ibge ORDER BY abs(p.longitude - c.lon), p.longitude) AS rn
  FROM pairs p JOIN cent c USING (codigo_ibge)
), nearest AS (
  SELECT a.codigo_ibge, a.latitude, b.longitude FROM lat_pick a JOIN lon_pick b USING (codigo_ibge)
  WHERE a.rn = 1 AND b.rn = 1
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
), gdaily AS (
WITH hours AS (
  SELECT valid_time, latitude, longitude, max(ssr) AS rnet, max(str) AS rterm, max(blh) AS pblhera5
  FROM reanalysis_hourly GROUP BY valid_time, latitude, longitude
)
SELECT CAST(valid_time AS DATE) AS date, latitude, longitude,
  max(rnet) AS rnet_max, min(rnet) AS rnet_min, avg(rnet) AS rnet_mea,
  max(rterm) AS rterm_max, min(rterm) AS rterm_min, avg(rterm) AS rterm_mea,
  max(pblhera5) AS pblhera5_max, min(pblhera5) AS pblhera5_min, avg(pblhera5) AS pblhera5_mea
FROM hours GROUP BY 1, 2, 3
), spine AS (
  SELECT n.codigo_ibge, n.latitude, n.longitude, CAST(g.d AS DATE) AS date
  FROM (SELECT DISTINCT codigo_ibge FROM dim) m JOIN nearest n USING (codigo_ibge),
       generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY) AS g(d)
)
SELECT s.codigo_ibge, s.date, d.rnet_max, d.rnet_min, d.rnet_mea, d.rterm_max, d.rterm_min, d.rterm_mea, d.pblhera5_max, d.pblhera5_min, d.pblhera5_mea
FROM spine s LEFT JOIN gdaily d ON d.latitude = s.latitude AND d.longitude = s.longitude AND d.date = s.date
