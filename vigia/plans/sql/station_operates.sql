-- Whether each station operated at some day of 2019-01-01 .. 2023-12-31 (null bounds open).
SELECT cd_station,
  (dt_inicio_operacao IS NULL OR dt_inicio_operacao <= DATE '2023-12-31')
  AND (dt_fim_operacao IS NULL OR dt_fim_operacao >= DATE '2019-01-01') AS operates
FROM weather_stations
