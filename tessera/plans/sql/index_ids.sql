WITH r AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, item_id, rating, rated_at, logged_at, source
    FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
      AND rating - rating = 0
)
SELECT 'u' AS side, user_id AS id, dense_rank() OVER (ORDER BY user_id) - 1 AS idx FROM (SELECT DISTINCT user_id FROM r)
UNION ALL
SELECT 'i' AS side, item_id AS id, dense_rank() OVER (ORDER BY item_id) - 1 AS idx FROM (SELECT DISTINCT item_id FROM r)
