-- Product, start time, orbit and date parsed from each distinct granule name.
WITH g AS (
  SELECT DISTINCT granule_id FROM swath_pixels
), p AS (
  SELECT granule_id,
    regexp_full_match(granule_id, '([^_]+)_([^_]+)_(.+)_([0-9]{8}T[0-9]{6})_([0-9]+)') AS ok,
    regexp_extract(granule_id, '^([^_]+)_([^_]+)_(.+)_([0-9]{8}T[0-9]{6})_([0-9]+)$', 3) AS product,
    regexp_extract(granule_id, '^([^_]+)_([^_]+)_(.+)_([0-9]{8}T[0-9]{6})_([0-9]+)$', 4) AS st,
    regexp_extract(granule_id, '^([^_]+)_([^_]+)_(.+)_([0-9]{8}T[0-9]{6})_([0-9]+)$', 5) AS orbit
  FROM g
)
SELECT granule_id,
  CASE WHEN ok THEN product END AS name_product,
  CASE WHEN ok THEN try_strptime(st, '%Y%m%dT%H%M%S') END AS start_time,
  CASE WHEN ok THEN TRY_CAST(orbit AS BIGINT) END AS orbit,
  CASE WHEN ok THEN CAST(try_strptime(st, '%Y%m%dT%H%M%S') AS DATE) END AS date
FROM p
