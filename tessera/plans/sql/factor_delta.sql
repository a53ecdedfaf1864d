WITH c AS (
    SELECT model_version, side, id, features,
           row_number() OVER (PARTITION BY model_version, side, id ORDER BY written_at DESC, features DESC) AS rn
    FROM factor_snapshots
    WHERE model_version IN (1, 2) AND features IS NOT NULL AND len(features) = 4
      AND len(list_filter(features, lambda x: NOT (x - x = 0))) = 0
),
old AS (SELECT side, id, features FROM c WHERE rn = 1 AND model_version = 1),
new AS (SELECT side, id, features FROM c WHERE rn = 1 AND model_version = 2),
merged AS (
    SELECT * FROM new UNION ALL
    SELECT * FROM old WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.side = old.side AND new.id = old.id)
),
pairs AS (
    SELECT o.side, list_sum(list_transform(range(1, 5), lambda k: (n.features[k] - o.features[k]) * (n.features[k] - o.features[k]))) AS d
    FROM old o JOIN merged n ON n.side = o.side AND n.id = o.id
),
sides AS (SELECT unnest(['u', 'i']) AS side)
SELECT s.side, count(p.d) AS n_shared, coalesce(sum(p.d), 0.0) AS delta FROM sides s LEFT JOIN pairs p USING (side) GROUP BY s.side
