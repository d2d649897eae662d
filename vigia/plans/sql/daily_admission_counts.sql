-- Asthma admissions 2019-2023 summed per municipality and admission day (days with records only).
WITH recs AS (
  SELECT a.*,
    CASE WHEN regexp_full_match(dt_inter, '[0-9]{8}')
         THEN CAST(try_strptime(dt_inter, '%Y%m%d') AS DATE) END AS date,
    upper(regexp_replace(diag_princ, '^\s+|\s+$', '', 'g')) AS cid,
    upper(regexp_replace(sexo, '^\s+|\s+$', '', 'g')) AS s,
    upper(regexp_replace(morte, '^\s+|\s+$', '', 'g')) AS d,
    CASE WHEN regexp_full_match(regexp_replace(cod_idade, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(cod_idade, '^\s+|\s+$', '', 'g') AS BIGINT) END AS u,
    CASE WHEN regexp_full_match(regexp_replace(idade, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(idade, '^\s+|\s+$', '', 'g') AS BIGINT) END AS v,
    CASE WHEN length(regexp_replace(munic_res, '^\s+|\s+$', '', 'g')) >= 6
         THEN regexp_replace(munic_res, '^\s+|\s+$', '', 'g')
         ELSE lpad(regexp_replace(munic_res, '^\s+|\s+$', '', 'g'), 6, '0') END AS res_key
  FROM admissions a
), kept AS (
  SELECT *,
    CAST(CASE
      WHEN u BETWEEN 1 AND 4 THEN
        CASE WHEN v IS NULL OR v < 0 THEN NULL
             WHEN u = 1 THEN v / (24 * 365.25) WHEN u = 2 THEN v / 365.25
             WHEN u = 3 THEN v / 12.0 ELSE v END
      WHEN v IS NULL OR v < 0 THEN NULL
      WHEN v < 1000 THEN v
      WHEN v // 1000 = 1 THEN (v % 1000) / (24 * 365.25)
      WHEN v // 1000 = 2 THEN (v % 1000) / 365.25
      WHEN v // 1000 = 3 THEN (v % 1000) / 12.0
      WHEN v // 1000 = 4 THEN (v % 1000)
    END AS DOUBLE) AS age,
    coalesce((regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) = 1)
             OR s IN ('M', 'MAS', 'MASC', 'MASCULINO'), false) AS m,
    coalesce((regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) = 3)
             OR s IN ('F', 'FEM', 'FEMININO'), false) AS w,
    coalesce((regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS BIGINT) = 1)
             OR d IN ('S', 'SIM', 'Y', 'YES', 'TRUE'), false) AS dead
  FROM recs
  WHERE (starts_with(cid, 'J45') OR starts_with(cid, 'J46'))
    AND date BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
    AND munic_res IS NOT NULL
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
), res_keys AS (
  SELECT DISTINCT codigo_ibge, substr(codigo_ibge, 1, 6) AS res_key FROM dim
  UNION SELECT DISTINCT codigo_ibge, codigo_ibge AS res_key FROM dim
), counts AS (
  SELECT k.codigo_ibge, r.date,
    count(*) AS cases_sum,
    sum(CAST(r.dead AS BIGINT)) AS deaths_sum,
    sum(CAST(coalesce(r.age >= 0 AND r.age < 1, false) AS BIGINT)) AS age_0_sum,
    sum(CAST(coalesce(r.age BETWEEN 1 AND 10, false) AS BIGINT)) AS age_1_10_sum,
    sum(CAST(coalesce(r.age BETWEEN 11 AND 20, false) AS BIGINT)) AS age_11_20_sum,
    sum(CAST(coalesce(r.age BETWEEN 21 AND 30, false) AS BIGINT)) AS age_21_30_sum,
    sum(CAST(coalesce(r.age BETWEEN 31 AND 40, false) AS BIGINT)) AS age_31_40_sum,
    sum(CAST(coalesce(r.age BETWEEN 41 AND 50, false) AS BIGINT)) AS age_41_50_sum,
    sum(CAST(coalesce(r.age BETWEEN 51 AND 60, false) AS BIGINT)) AS age_51_60_sum,
    sum(CAST(coalesce(r.age BETWEEN 61 AND 70, false) AS BIGINT)) AS age_61_70_sum,
    sum(CAST(coalesce(r.age >= 71, false) AS BIGINT)) AS age_m70_sum,
    sum(CAST(r.m AS BIGINT)) AS man_sum,
    sum(CAST(r.w AND NOT r.m AS BIGINT)) AS woman_sum,
    sum(CAST(NOT r.m AND NOT r.w AS BIGINT)) AS unknownsex_sum
  FROM kept r JOIN res_keys k ON k.res_key = r.res_key
  GROUP BY k.codigo_ibge, r.date
)
SELECT codigo_ibge, date, cases_sum, deaths_sum, age_0_sum, age_1_10_sum, age_11_20_sum, age_21_30_sum, age_31_40_sum, age_41_50_sum, age_51_60_sum, age_61_70_sum, age_m70_sum, man_sum, woman_sum, unknownsex_sum FROM counts
