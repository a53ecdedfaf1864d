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
users AS (SELECT id, features FROM m WHERE side = 'u' AND id IN (SELECT user_id FROM r)),
items AS (SELECT id, features FROM m WHERE side = 'i'),
cand AS (
    SELECT u.id AS user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
    FROM users u JOIN items i ON true
    WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = u.id AND r.item_id = i.id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM cand)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranked WHERE rank <= 10
