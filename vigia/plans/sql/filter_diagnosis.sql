-- Asthma records (ICD-10 prefixes J45, J46) with the trimmed upper-case diagnosis.
SELECT n_aih, munic_res, dt_inter, diag_princ, cid AS cid_principal
FROM (SELECT *, upper(regexp_replace(diag_princ, '^\s+|\s+$', '', 'g')) AS cid FROM admissions)
WHERE starts_with(cid, 'J45') OR starts_with(cid, 'J46')
