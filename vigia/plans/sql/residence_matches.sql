-- Admission records paired with every municipality whose 6- or 7-digit code equals the padded residence code.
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
), res_keys AS (
  SELECT DISTINCT codigo_ibge, substr(codigo_ibge, 1, 6) AS res_key FROM dim
  UNION SELECT DISTINCT codigo_ibge, codigo_ibge AS res_key FROM dim
), recs AS (
  SELECT n_aih, dt_inter, diag_princ,
    CASE WHEN length(regexp_replace(munic_res, '^\s+|\s+$', '', 'g')) >= 6
         THEN regexp_replace(munic_res, '^\s+|\s+$', '', 'g')
         ELSE lpad(regexp_replace(munic_res, '^\s+|\s+$', '', 'g'), 6, '0') END AS res_key
  FROM admissions WHERE munic_res IS NOT NULL
)
SELECT k.codigo_ibge, r.n_aih, r.dt_inter, r.diag_princ
FROM recs r JOIN res_keys k ON k.res_key = r.res_key
