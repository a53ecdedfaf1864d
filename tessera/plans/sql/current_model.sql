WITH m_all AS (
    SELECT side, id, features, model_version, written_at,
           row_number() OVER (PARTITION BY side, id ORDER BY model_version DESC, written_at DESC, features DESC) AS rn
    FROM factor_snapshots
    WHERE features IS NOT NULL AND len(features) = 4
      AND len(list_filter(features, lambda x: NOT (x - x = 0))) = 0
),
m AS (SELECT side, id, features, model_version, written_at FROM m_all WHERE rn = 1)
SELECT side, id, features, model_version, written_at FROM m
