-- Nine age-band flags of each record's decoded age; ages between bands are in none.
WITH aged AS (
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
)
SELECT n_aih, age_years,
  CAST(coalesce(age_years >= 0 AND age_years < 1, false) AS INTEGER) AS age_0,
  CAST(coalesce(age_years BETWEEN 1 AND 10, false) AS INTEGER) AS age_1_10,
  CAST(coalesce(age_years BETWEEN 11 AND 20, false) AS INTEGER) AS age_11_20,
  CAST(coalesce(age_years BETWEEN 21 AND 30, false) AS INTEGER) AS age_21_30,
  CAST(coalesce(age_years BETWEEN 31 AND 40, false) AS INTEGER) AS age_31_40,
  CAST(coalesce(age_years BETWEEN 41 AND 50, false) AS INTEGER) AS age_41_50,
  CAST(coalesce(age_years BETWEEN 51 AND 60, false) AS INTEGER) AS age_51_60,
  CAST(coalesce(age_years BETWEEN 61 AND 70, false) AS INTEGER) AS age_61_70,
  CAST(coalesce(age_years >= 71, false) AS INTEGER) AS age_m70
FROM aged
