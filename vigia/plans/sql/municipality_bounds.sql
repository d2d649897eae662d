-- North, west, south, east over all outer-ring points of each municipality.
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
SELECT codigo_ibge, max(q.lat) AS north, min(q.lon) AS west, min(q.lat) AS south, max(q.lon) AS east
FROM pts GROUP BY codigo_ibge
