-- Daily max, min and mean per monitor and pollutant; where pages overlap on an hour the latest fetched page wins.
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
SELECT * FROM daily
