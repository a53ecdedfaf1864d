WITH r AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, item_id, rating, rated_at, logged_at, source
    FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
      AND rating - rating = 0
)
SELECT 'u' AS side, user_id AS id, [('0x' || substr(md5('42:u:' || user_id || ':0'), 1, 8))::UBIGINT / 4294967296.0, ('0x' || substr(md5('42:u:' || user_id || ':1'), 1, 8))::UBIGINT / 4294967296.0, ('0x' || substr(md5('42:u:' || user_id || ':2'), 1, 8))::UBIGINT / 4294967296.0, ('0x' || substr(md5('42:u:' || user_id || ':3'), 1, 8))::UBIGINT / 4294967296.0] AS features FROM (SELECT DISTINCT user_id FROM r)
UNION ALL
SELECT 'i' AS side, item_id AS id, [('0x' || substr(md5('42:i:' || item_id || ':0'), 1, 8))::UBIGINT / 4294967296.0, ('0x' || substr(md5('42:i:' || item_id || ':1'), 1, 8))::UBIGINT / 4294967296.0, ('0x' || substr(md5('42:i:' || item_id || ':2'), 1, 8))::UBIGINT / 4294967296.0, ('0x' || substr(md5('42:i:' || item_id || ':3'), 1, 8))::UBIGINT / 4294967296.0] AS features FROM (SELECT DISTINCT item_id FROM r)
