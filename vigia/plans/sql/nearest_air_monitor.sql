-- Nearest air monitor of each SP municipality in the spherical Web Mercator plane, ties to the lower code.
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
