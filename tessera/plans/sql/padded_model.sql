WITH m_all AS (
    SELECT side, id, features, model_version, written_at,
           row_number() OVER (PARTITION BY side, id ORDER BY model_version DESC, written_at DESC, features DESC) AS rn
    FROM factor_snapshots
    WHERE features IS NOT NULL AND len(features) = 4
      AND len(list_filter(features, lambda x: NOT (x - x = 0))) = 0
),
m AS (SELECT side, id, features, model_version, written_at FROM m_all WHERE rn = 1),
mx AS (SELECT side, max(id) AS top FROM m GROUP BY side),
ids AS (SELECT side, unnest(range(1, top + 1)) AS id FROM mx)
SELECT ids.side, ids.id, coalesce(m.features, [0.0, 0.0, 0.0, 0.0]::DOUBLE[]) AS features
FROM ids LEFT JOIN m ON m.side = ids.side AND m.id = ids.id
