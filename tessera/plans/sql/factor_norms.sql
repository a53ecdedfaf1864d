WITH m_all AS (
    SELECT side, id, features, model_version, written_at,
           row_number() OVER (PARTITION BY side, id ORDER BY model_version DESC, written_at DESC, features DESC) AS rn
    FROM factor_snapshots
    WHERE features IS NOT NULL AND len(features) = 4
      AND len(list_filter(features, lambda x: NOT (x - x = 0))) = 0
),
m AS (SELECT side, id, features, model_version, written_at FROM m_all WHERE rn = 1),
cells AS (SELECT side, CAST(k - 1 AS INTEGER) AS factor, features[k] AS value FROM m, range(1, 5) t(k))
SELECT side, factor, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY side, factor
