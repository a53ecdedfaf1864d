WITH m_all AS (
    SELECT side, id, features, model_version, written_at,
           row_number() OVER (PARTITION BY side, id ORDER BY model_version DESC, written_at DESC, features DESC) AS rn
    FROM factor_snapshots
    WHERE features IS NOT NULL AND len(features) = 4
      AND len(list_filter(features, lambda x: NOT (x - x = 0))) = 0
),
m AS (SELECT side, id, features, model_version, written_at FROM m_all WHERE rn = 1),
items AS (SELECT id, features FROM m WHERE side = 'i' AND len(list_filter(features, lambda x: x <> 0)) > 0),
pairs AS (
    SELECT a.id AS item_id, b.id AS other_item_id,
           list_dot_product(a.features, b.features)
             / (sqrt(list_dot_product(a.features, a.features)) * sqrt(list_dot_product(b.features, b.features))) AS similarity
    FROM items a JOIN items b ON a.id <> b.id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id) AS rank FROM pairs)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, similarity FROM ranked WHERE rank <= 10
