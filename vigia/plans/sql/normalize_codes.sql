-- 7- and 6-digit forms and state of each municipality code.
WITH c AS (
  SELECT muni_file, regexp_replace(code_muni, '[^0-9]', '', 'g') AS c
  FROM municipalities WHERE code_muni IS NOT NULL
)
SELECT muni_file,
  CASE WHEN length(c) = 7 THEN c END AS code7,
  CASE WHEN length(c) IN (6, 7) THEN substr(c, 1, 6) END AS code6,
  CASE WHEN length(c) IN (6, 7) THEN substr(c, 1, 2) END AS uf_code,
  CASE WHEN length(c) IN (6, 7) THEN CASE substr(c, 1, 2)
    WHEN '11' THEN 'RO' WHEN '12' THEN 'AC' WHEN '13' THEN 'AM' WHEN '14' THEN 'RR'
    WHEN '15' THEN 'PA' WHEN '16' THEN 'AP' WHEN '17' THEN 'TO' WHEN '21' THEN 'MA'
    WHEN '22' THEN 'PI' WHEN '23' THEN 'CE' WHEN '24' THEN 'RN' WHEN '25' THEN 'PB'
    WHEN '26' THEN 'PE' WHEN '27' THEN 'AL' WHEN '28' THEN 'SE' WHEN '29' THEN 'BA'
    WHEN '31' THEN 'MG' WHEN '32' THEN 'ES' WHEN '33' THEN 'RJ' WHEN '35' THEN 'SP'
    WHEN '41' THEN 'PR' WHEN '42' THEN 'SC' WHEN '43' THEN 'RS' WHEN '50' THEN 'MS'
    WHEN '51' THEN 'MT' WHEN '52' THEN 'GO' WHEN '53' THEN 'DF' END END AS uf
FROM c
