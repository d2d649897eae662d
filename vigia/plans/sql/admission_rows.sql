-- Every admission row as filed, all columns as text.
SELECT n_aih, uf, ano_cmpt, mes_cmpt, munic_res, dt_inter, diag_princ, sexo, morte, idade, cod_idade
FROM admissions
