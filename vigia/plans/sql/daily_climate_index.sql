-- Daily index in 2019-2023 from the latest valued month, null after the last valued month's end.
WITH monthly AS (
WITH toks AS (
  SELECT line_no, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t
  FROM oni_lines
), years AS (
  SELECT line_no, t, CAST(t[1] AS INTEGER) AS year FROM toks
  WHERE regexp_full_match(t[1], '[0-9]{4}') AND CAST(t[1] AS INTEGER) BETWEEN 1950 AND 2030
), vals AS (
  SELECT line_no, year, k, TRY_CAST(t[k + 1] AS DOUBLE) AS v
  FROM years, generate_series(1, 12) AS g(k)
  WHERE k + 1 <= len(t)
), firsts AS (
  SELECT year, k, arg_min(v, line_no) AS v FROM vals
  WHERE v IS NOT NULL AND NOT isnan(v) AND v > -99.0
  GROUP BY year, k
)
SELECT make_date(year, k, 1) AS month_start, v AS elnino_ind FROM firsts
), days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY) AS g(d)
)
SELECT days.date,
  CASE WHEN days.date <= (SELECT last_day(max(month_start)) FROM monthly) THEN monthly.elnino_ind END AS elnino_ind
FROM days ASOF LEFT JOIN monthly ON days.date >= monthly.month_start
