-- Age in years from the magnitude (idade) and unit (cod_idade) of each record.
WITH t AS (
  SELECT n_aih, idade, cod_idade,
    CASE WHEN regexp_full_match(regexp_replace(cod_idade, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(cod_idade, '^\s+|\s+$', '', 'g') AS BIGINT) END AS u,
    CASE WHEN regexp_full_match(regexp_replace(idade, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(idade, '^\s+|\s+$', '', 'g') AS BIGINT) END AS v
  FROM admissions
)
SELECT n_aih, idade, cod_idade,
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
  END AS DOUBLE) AS age_years
FROM t
