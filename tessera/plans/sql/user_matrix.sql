SELECT line_no AS id, list_transform(string_split(line, ','), lambda x: CAST(trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS features
FROM user_factor_lines
