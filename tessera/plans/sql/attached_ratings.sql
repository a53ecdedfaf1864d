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
m AS (SELECT side, id, features, model_version, written_at FROM m_all WHERE rn = 1)
SELECT r.event_id, r.rating, w.features AS w, h.features AS h
FROM r JOIN m w ON w.side = 'u' AND w.id = r.user_id JOIN m h ON h.side = 'i' AND h.id = r.item_id
