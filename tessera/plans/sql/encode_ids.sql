WITH r AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, item_id, rating, rated_at, logged_at, source
    FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
      AND rating - rating = 0
),
u AS (SELECT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM r)),
i AS (SELECT item_id, dense_rank() OVER (ORDER BY item_id) - 1 AS item_idx FROM (SELECT DISTINCT item_id FROM r))
SELECT event_id, user_idx, item_idx, rating FROM r JOIN u USING (user_id) JOIN i USING (item_id)
