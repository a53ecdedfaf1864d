WITH w AS (
    SELECT line_no AS id, list_transform(string_split(line, ','), lambda x: CAST(trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS features
    FROM user_factor_lines
),
cells AS (
    SELECT factor_no, k AS id, CAST(trim(string_split(line, ',')[k], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS value
    FROM item_factor_lines, range(1, len(string_split(line, ',')) + 1) t(k)
),
h AS (SELECT id, list(value ORDER BY factor_no) AS features FROM cells GROUP BY id)
SELECT 'u' AS side, id, features FROM w WHERE len(list_filter(features, lambda x: x <> 0 OR NOT (x - x = 0))) > 0
UNION ALL
SELECT 'i' AS side, id, features FROM h WHERE len(list_filter(features, lambda x: x <> 0 OR NOT (x - x = 0))) > 0
