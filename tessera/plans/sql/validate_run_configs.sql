SELECT run_id, reason IS NULL AS valid, reason FROM (
    SELECT DISTINCT ON (run_id) run_id,
           CASE WHEN num_factors < 1 THEN 'num_factors' WHEN num_workers < 1 THEN 'num_workers'
                WHEN num_itrns < 1 THEN 'num_itrns' WHEN beta_value IS NULL OR beta_value <= 0 THEN 'beta_value'
                WHEN lambda_value IS NULL OR lambda_value < 0 THEN 'lambda_value'
                WHEN w_path = h_path THEN 'paths' END AS reason
    FROM run_configs
)
