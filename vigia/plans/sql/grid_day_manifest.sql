-- Every day from the first to the last UTC date of the hourly grid, with its month and stream number.
WITH span AS (
  SELECT min(CAST(valid_time AS DATE)) AS a, max(CAST(valid_time AS DATE)) AS b FROM reanalysis_hourly
), days AS (
  SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM span
)
SELECT date, CAST(date_trunc('month', date) AS DATE) AS month,
  CAST(CASE WHEN year(date) >= 2011 THEN 400 WHEN year(date) >= 2001 THEN 300
            WHEN year(date) >= 1992 THEN 200 ELSE 100 END AS INTEGER) AS stream
FROM days
