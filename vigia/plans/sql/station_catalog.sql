-- Stations with the municipality code from cd_wsi and the station type recoded.
SELECT cd_station,
  CASE WHEN split_part(cd_wsi, '-', 4) <> '' THEN substr(split_part(cd_wsi, '-', 4), 1, 7) END AS ibge_code,
  CASE lower(strip_accents(regexp_replace(tp_station, '^\s+|\s+$', '', 'g')))
    WHEN 'automatica' THEN 'Automatic' WHEN 'convencional' THEN 'Conventional'
    ELSE regexp_replace(tp_station, '^\s+|\s+$', '', 'g') END AS tp,
  latitude, longitude, dt_inicio_operacao, dt_fim_operacao
FROM weather_stations
