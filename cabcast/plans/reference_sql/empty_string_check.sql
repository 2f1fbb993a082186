SELECT source_file, line_number, 'station_name' AS column_name FROM raw_weather WHERE trim(station_name, ' ') = ''
UNION ALL SELECT source_file, line_number, 'sky_condition' FROM raw_weather WHERE trim(sky_condition, ' ') = ''
