-- Ozone and nitrogen-dioxide swath statistics for every municipality and day of 2019-2023, null where no pixel qualifies.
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
), regions AS (
  SELECT m.muni_file, r.codigo_ibge, m.polygons
  FROM municipalities m JOIN resolved r USING (muni_file) WHERE r.codigo_ibge IS NOT NULL
), parts AS (
  SELECT muni_file, unnest(polygons) AS p, generate_subscripts(polygons, 1) AS k FROM regions
), pts AS (
  SELECT muni_file, k, p.part AS part, p.hole AS hole, unnest(p.ring) AS q, generate_subscripts(p.ring, 1) AS i
  FROM parts
), edges AS (
  SELECT a.muni_file, a.k, a.part, a.hole, a.q.lon AS x0, a.q.lat AS y0, b.q.lon AS x1, b.q.lat AS y1
  FROM pts a JOIN pts b ON a.muni_file = b.muni_file AND a.k = b.k AND b.i = a.i + 1
), bounds AS (
  SELECT muni_file, min(q.lon) AS w, max(q.lon) AS e, min(q.lat) AS s, max(q.lat) AS n
  FROM pts WHERE NOT hole GROUP BY muni_file
), px AS (
  SELECT row_number() OVER () AS pid, * FROM swath_pixels
), cand AS (
  SELECT px.pid, px.latitude AS y, px.longitude AS x, b.muni_file
  FROM px JOIN bounds b ON px.longitude BETWEEN b.w AND b.e AND px.latitude BETWEEN b.s AND b.n
), ring_test AS (
  SELECT c.pid, c.muni_file, e.k, any_value(e.part) AS part, any_value(e.hole) AS hole,
    sum(CASE WHEN (e.y0 > c.y) <> (e.y1 > c.y)
              AND c.x < (e.x1 - e.x0) * (c.y - e.y0) / (e.y1 - e.y0) + e.x0 THEN 1 ELSE 0 END) % 2 = 1 AS inside,
    bool_or(abs((e.x1 - e.x0) * (c.y - e.y0) - (e.y1 - e.y0) * (c.x - e.x0)) <= 1e-12
            AND c.x BETWEEN least(e.x0, e.x1) AND greatest(e.x0, e.x1)
            AND c.y BETWEEN least(e.y0, e.y1) AND greatest(e.y0, e.y1)) AS on_edge
  FROM cand c JOIN edges e ON e.muni_file = c.muni_file
  GROUP BY c.pid, c.muni_file, e.k
), outer_hits AS (
  SELECT pid, muni_file, part FROM ring_test WHERE NOT hole AND (inside OR on_edge)
), hole_hits AS (
  SELECT pid, muni_file, part FROM ring_test WHERE hole AND inside AND NOT on_edge
), matched AS (
  SELECT DISTINCT o.pid, o.muni_file FROM outer_hits o
  WHERE NOT EXISTS (SELECT 1 FROM hole_hits h
                    WHERE h.pid = o.pid AND h.muni_file = o.muni_file AND h.part = o.part)
), pairs AS (
  SELECT px.*, r.codigo_ibge FROM matched m JOIN px USING (pid) JOIN regions r USING (muni_file)
), good AS (
  SELECT product, codigo_ibge, CAST(time_utc AS DATE) AS date, granule_id, column_value * 2241.15 AS dobson
  FROM pairs
  WHERE ((product = 'O3' AND qa_value > 0.5) OR (product = 'NO2' AND qa_value > 0.75))
    AND column_value <> 9.96921e36 AND NOT isnan(column_value)
), per_granule AS (
  SELECT product, codigo_ibge, date, granule_id, max(dobson) AS g_max, min(dobson) AS g_min, avg(dobson) AS g_mea
  FROM good GROUP BY 1, 2, 3, 4
)
, daily AS (
SELECT product, codigo_ibge, date, avg(g_max) AS value_max, avg(g_min) AS value_min, avg(g_mea) AS value_mea,
  count(*) AS granules
FROM per_granule GROUP BY 1, 2, 3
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
), spine AS (
  SELECT c.codigo_ibge, CAST(g.d AS DATE) AS date
  FROM (SELECT DISTINCT codigo_ibge FROM dim) c,
       generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY) AS g(d)
), side AS (
  SELECT codigo_ibge, date,
    max(CASE WHEN product = 'NO2' THEN value_max END) AS no2tropomi_max,
    max(CASE WHEN product = 'NO2' THEN value_min END) AS no2tropomi_min,
    max(CASE WHEN product = 'NO2' THEN value_mea END) AS no2tropomi_mea,
    max(CASE WHEN product = 'O3' THEN value_max END) AS o3tropomi_max,
    max(CASE WHEN product = 'O3' THEN value_min END) AS o3tropomi_min,
    max(CASE WHEN product = 'O3' THEN value_mea END) AS o3tropomi_mea
  FROM daily GROUP BY codigo_ibge, date
)
SELECT s.codigo_ibge, s.date, d.no2tropomi_max, d.no2tropomi_min, d.no2tropomi_mea,
  d.o3tropomi_max, d.o3tropomi_min, d.o3tropomi_mea
FROM spine s LEFT JOIN side d USING (codigo_ibge, date)
