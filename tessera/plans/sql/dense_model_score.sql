WITH t AS (
    SELECT file_name, line_no, line,
           trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
           list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS f
    FROM triple_lines
),
tp AS (
    SELECT file_name, line_no, line, blank, len(f) AS nf,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
           CASE WHEN len(f) >= 2 THEN CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END END AS item_id,
           CASE WHEN len(f) >= 3 THEN CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f[3] AS DOUBLE) - TRY_CAST(f[3] AS DOUBLE) = 0 THEN TRY_CAST(f[3] AS DOUBLE) END END AS rating
    FROM t
),
tj AS (
    SELECT *, CASE WHEN nf < 3 THEN 'fields' WHEN user_id IS NULL THEN 'user_id'
                   WHEN item_id IS NULL THEN 'item_id' WHEN rating IS NULL THEN 'rating' END AS reason
    FROM tp
),
w AS (
    SELECT line_no AS id, list_transform(string_split(line, ','), lambda x: CAST(trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS features
    FROM user_factor_lines
),
cells AS (
    SELECT factor_no, k AS id, CAST(trim(string_split(line, ',')[k], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS value
    FROM item_factor_lines, range(1, len(string_split(line, ',')) + 1) t(k)
),
h AS (SELECT id, list(value ORDER BY factor_no) AS features FROM cells GROUP BY id),
s AS (
    SELECT tj.rating, coalesce(list_dot_product(w.features, h.features), 0.0) AS p
    FROM tj LEFT JOIN w ON w.id = tj.user_id LEFT JOIN h ON h.id = tj.item_id
    WHERE NOT tj.blank AND tj.reason IS NULL
)
SELECT count(*) AS n, count(*) FILTER (WHERE NOT (p - p = 0)) AS n_nonfinite,
       avg((rating - p) * (rating - p)) FILTER (WHERE p - p = 0) AS mse
FROM s
