-- Area-weighted planar centroid of each municipality, holes subtracted, parts combined.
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
