WITH c AS (
    SELECT model_version, side, id, features,
           row_number() OVER (PARTITION BY model_version, side, id ORDER BY written_at DESC, features DESC) AS rn
    FROM factor_snapshots
    WHERE features IS NOT NULL AND len(features) = 4
      AND len(list_filter(features, lambda x: NOT (x - x = 0))) = 0
),
v AS (
    SELECT model_version, side, id, features,
           lag(features) OVER (PARTITION BY side, id ORDER BY model_version) AS prior
    FROM c WHERE rn = 1
)
SELECT model_version, side, count(*) AS n_rows, count(*) FILTER (WHERE prior IS NULL) AS n_new,
       count(*) FILTER (WHERE prior IS NOT NULL) AS n_changed,
       coalesce(sum(list_sum(list_transform(range(1, 5), lambda k: (features[k] - prior[k]) * (features[k] - prior[k]))))
                FILTER (WHERE prior IS NOT NULL), 0.0) AS sum_sq_change
FROM v GROUP BY model_version, side
