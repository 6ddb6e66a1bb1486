WITH t AS (SELECT DISTINCT ON (run_id, trial) * FROM search_trials)
SELECT run_id, min(model_name) AS model_name, count(*) AS n_trials,
       count(*) FILTER (WHERE roc_auc IS NULL OR isnan(roc_auc)) AS n_failed,
       max(roc_auc) FILTER (WHERE roc_auc IS NOT NULL AND NOT isnan(roc_auc)) AS best_auc,
       avg(roc_auc) FILTER (WHERE roc_auc IS NOT NULL AND NOT isnan(roc_auc)) AS mean_auc,
       count(DISTINCT (n_estimators, max_depth, min_samples_split)) AS n_points,
       min(started_at) AS started_at, sum(duration_s) AS total_duration_s
FROM t GROUP BY run_id
