WITH c AS (
    SELECT model_version, side, id, features,
           row_number() OVER (PARTITION BY model_version, side, id ORDER BY written_at DESC, features DESC) AS rn
    FROM factor_snapshots
    WHERE model_version IN (1, 2) AND features IS NOT NULL AND len(features) = 4
      AND len(list_filter(features, lambda x: NOT (x - x = 0))) = 0
),
old AS (SELECT side, id, features, model_version FROM c WHERE rn = 1 AND model_version = 1),
new AS (SELECT side, id, features, model_version FROM c WHERE rn = 1 AND model_version = 2)
SELECT * FROM new
UNION ALL
SELECT * FROM old WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.side = old.side AND new.id = old.id)
