WITH r AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, item_id, rating, rated_at, logged_at, source
    FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
      AND rating - rating = 0
),
nu AS (SELECT user_id, count(*) AS n_u FROM r GROUP BY user_id),
ni AS (SELECT item_id, count(*) AS n_i FROM r GROUP BY item_id),
v AS (
    SELECT r.event_id, r.rating, n_u, n_i, [('0x' || substr(md5('42:u:' || r.user_id || ':0'), 1, 8))::UBIGINT / 4294967296.0, ('0x' || substr(md5('42:u:' || r.user_id || ':1'), 1, 8))::UBIGINT / 4294967296.0, ('0x' || substr(md5('42:u:' || r.user_id || ':2'), 1, 8))::UBIGINT / 4294967296.0, ('0x' || substr(md5('42:u:' || r.user_id || ':3'), 1, 8))::UBIGINT / 4294967296.0] AS w, [('0x' || substr(md5('42:i:' || r.item_id || ':0'), 1, 8))::UBIGINT / 4294967296.0, ('0x' || substr(md5('42:i:' || r.item_id || ':1'), 1, 8))::UBIGINT / 4294967296.0, ('0x' || substr(md5('42:i:' || r.item_id || ':2'), 1, 8))::UBIGINT / 4294967296.0, ('0x' || substr(md5('42:i:' || r.item_id || ':3'), 1, 8))::UBIGINT / 4294967296.0] AS h
    FROM r JOIN nu USING (user_id) JOIN ni USING (item_id)
),
e AS (SELECT *, -2.0 * (rating - list_dot_product(w, h)) AS m FROM v)
SELECT event_id,
       list_transform(range(1, 5), lambda k: m * h[k] + (0.2 / n_u) * w[k]) AS grad_w,
       list_transform(range(1, 5), lambda k: m * w[k] + (0.2 / n_i) * h[k]) AS grad_h
FROM e
