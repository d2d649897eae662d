-- Stations whose code equals each municipality's, else shares its first six digits.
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
)
SELECT * FROM by_code
