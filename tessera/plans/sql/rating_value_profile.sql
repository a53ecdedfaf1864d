WITH e AS (SELECT DISTINCT ON (event_id) rating FROM rating_events),
c AS (
    SELECT CASE WHEN rating IS NULL THEN 'null' WHEN lower(CAST(rating AS VARCHAR)) IN ('nan', '-nan') THEN 'nan' WHEN NOT (rating - rating = 0) THEN 'infinite'
                WHEN rating < 0 THEN 'negative' WHEN rating = 0 THEN 'zero' WHEN rating > 5 THEN 'above_5'
                WHEN rating <> floor(rating) THEN 'fractional' ELSE 'star' END AS rating_class
    FROM e
),
classes AS (SELECT unnest(['null', 'nan', 'infinite', 'negative', 'zero', 'fractional', 'star', 'above_5']) AS rating_class)
SELECT rating_class, count(c.rating_class) AS n_events FROM classes LEFT JOIN c USING (rating_class) GROUP BY rating_class
