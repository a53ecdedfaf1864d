WITH i0 AS (
    SELECT path, line_no, line,
           regexp_extract(path, '([^/]*)$', 1) AS base,
           trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR regexp_full_match(line, '[ \t\n\x0B\f\r]*[0-9]+:[ \t\n\x0B\f\r]*') AS skip,
           list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS f
    FROM item_file_lines
),
ip AS (
    SELECT path, line_no, line, skip, len(f) AS nf,
           CASE WHEN length(base) > 7 THEN CASE WHEN regexp_full_match(substr(base, 4, length(base) - 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(base, 4, length(base) - 7) AS BIGINT) END END AS item_id,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
           CASE WHEN len(f) >= 2 THEN CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f[2] AS DOUBLE) - TRY_CAST(f[2] AS DOUBLE) = 0 THEN TRY_CAST(f[2] AS DOUBLE) END END AS rating
    FROM i0
),
ij AS (
    SELECT *, CASE WHEN item_id IS NULL THEN 'file_name' WHEN nf < 2 THEN 'fields'
                   WHEN user_id IS NULL THEN 'user_id' WHEN rating IS NULL THEN 'rating' END AS reason
    FROM ip
)
SELECT path, line_no, line, reason FROM ij WHERE NOT skip AND reason IS NOT NULL
