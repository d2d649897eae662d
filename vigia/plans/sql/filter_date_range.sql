-- Records whose strict yyyyMMdd admission date lies in 2019-01-01 .. 2023-12-31.
SELECT n_aih, munic_res, d AS date
FROM (SELECT *, CASE WHEN regexp_full_match(dt_inter, '[0-9]{8}')
                     THEN CAST(try_strptime(dt_inter, '%Y%m%d') AS DATE) END AS d
      FROM admissions)
WHERE d BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
