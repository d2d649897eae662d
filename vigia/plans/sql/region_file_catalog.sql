-- Region files with code, path and name: coded files first by code then name, code-less last by name.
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
)
SELECT r.muni_file AS path, r.codigo_ibge, m.name_muni AS name,
  CAST(row_number() OVER (ORDER BY r.codigo_ibge IS NULL, r.codigo_ibge, m.name_muni, r.muni_file) AS INTEGER) AS position
FROM resolved r JOIN municipalities m USING (muni_file)
