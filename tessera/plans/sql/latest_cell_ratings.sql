WITH r AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, item_id, rating, rated_at, logged_at, source
    FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
      AND rating - rating = 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, event_id DESC) AS rn,
           count(*) OVER (PARTITION BY user_id, item_id) AS n_events
    FROM r
)
SELECT user_id, item_id, rating, rated_at, event_id, n_events FROM ranked WHERE rn = 1
