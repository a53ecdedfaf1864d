WITH cells AS (
    SELECT factor_no, k AS id, CAST(trim(string_split(line, ',')[k], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS value
    FROM item_factor_lines, range(1, len(string_split(line, ',')) + 1) t(k)
)
SELECT id, list(value ORDER BY factor_no) AS features FROM cells GROUP BY id
