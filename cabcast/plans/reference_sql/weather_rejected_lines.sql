SELECT s.source_file, s.line_number, CAST(len(s.fields) AS BIGINT) AS field_count, w.line
FROM weather_split s JOIN weather_lines w ON w.source_file = s.source_file AND w.line_number = s.line_number
WHERE len(s.fields) <> 200
