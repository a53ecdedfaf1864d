WITH d AS (SELECT DISTINCT * FROM factor_snapshots),
v AS (
    SELECT *, features IS NOT NULL AND len(features) = 4
              AND len(list_filter(features, lambda x: NOT (x - x = 0))) = 0 AS ok
    FROM d
),
conflicts AS (
    SELECT model_version, side, id FROM v WHERE ok GROUP BY model_version, side, id HAVING count(DISTINCT features) > 1
)
SELECT v.model_version, v.side, v.id, v.written_at, CAST(len(v.features) AS INTEGER) AS n_values,
       CASE WHEN v.features IS NULL THEN 'null' WHEN len(v.features) <> 4 THEN 'length' WHEN NOT v.ok THEN 'nonfinite'
            WHEN c.id IS NOT NULL THEN 'conflict' END AS reason
FROM v LEFT JOIN conflicts c ON c.model_version = v.model_version AND c.side = v.side AND c.id = v.id
WHERE NOT v.ok OR c.id IS NOT NULL
