WITH r AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, item_id, rating, rated_at, logged_at, source
    FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
      AND rating - rating = 0
),
m_all AS (
    SELECT side, id, features, model_version, written_at,
           row_number() OVER (PARTITION BY side, id ORDER BY model_version DESC, written_at DESC, features DESC) AS rn
    FROM factor_snapshots
    WHERE features IS NOT NULL AND len(features) = 4
      AND len(list_filter(features, lambda x: NOT (x - x = 0))) = 0
),
m AS (SELECT side, id, features, model_version, written_at FROM m_all WHERE rn = 1),
scored AS (
    SELECT r.*, coalesce(list_dot_product(w.features, h.features), 0.0) AS p,
           w.features IS NOT NULL AS has_user, h.features IS NOT NULL AS has_item
    FROM r
    LEFT JOIN m w ON w.side = 'u' AND w.id = r.user_id
    LEFT JOIN m h ON h.side = 'i' AND h.id = r.item_id
),
u AS (SELECT user_id, count(*) AS deg, sum((rating - p) * (rating - p)) AS sse FROM scored GROUP BY user_id)
SELECT CAST(floor(log2(deg)) AS INTEGER) AS bucket, count(*) AS n_users, sum(deg) AS n_ratings, sum(sse) / sum(deg) AS mse
FROM u GROUP BY 1
