WITH r AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, item_id, rating, rated_at, logged_at, source
    FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
      AND rating - rating = 0
),
users AS (SELECT user_id, (dense_rank() OVER (ORDER BY user_id)) - 1 AS uidx FROM (SELECT DISTINCT user_id FROM r)),
items AS (SELECT item_id, (dense_rank() OVER (ORDER BY item_id)) - 1 AS iidx FROM (SELECT DISTINCT item_id FROM r)),
n_items AS (SELECT count(*) AS n FROM items),
blocked AS (
    SELECT r.event_id, r.user_id, r.item_id, r.rating,
           CAST(uidx % 4 AS INTEGER) AS row_block,
           CAST((iidx * 4) // n_items.n AS INTEGER) AS col_block
    FROM r JOIN users USING (user_id) JOIN items USING (item_id), n_items
),
b AS (SELECT *, CAST(((col_block - row_block) % 4 + 4) % 4 AS INTEGER) AS stratum FROM blocked)
SELECT event_id, user_id, item_id, rating, row_block, col_block, stratum FROM b
