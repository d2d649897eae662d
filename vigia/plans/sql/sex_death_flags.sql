-- Sex flags (code 1 or M words male, code 3 or F words female) and the death flag.
WITH t AS (
  SELECT n_aih,
    upper(regexp_replace(sexo, '^\s+|\s+$', '', 'g')) AS s,
    upper(regexp_replace(morte, '^\s+|\s+$', '', 'g')) AS d
  FROM admissions
), f AS (
  SELECT n_aih,
    coalesce((regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) = 1)
             OR s IN ('M', 'MAS', 'MASC', 'MASCULINO'), false) AS m,
    coalesce((regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) = 3)
             OR s IN ('F', 'FEM', 'FEMININO'), false) AS w,
    coalesce((regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS BIGINT) = 1)
             OR d IN ('S', 'SIM', 'Y', 'YES', 'TRUE'), false) AS dead
  FROM t
)
SELECT n_aih, CAST(m AS INTEGER) AS man, CAST(w AND NOT m AS INTEGER) AS woman,
       CAST(NOT m AND NOT w AS INTEGER) AS unknownsex, CAST(dead AS INTEGER) AS death
FROM f
