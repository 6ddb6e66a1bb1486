WITH t AS (SELECT DISTINCT ON (run_id, trial) * FROM search_trials),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC, trial ASC) AS pos
  FROM t WHERE roc_auc IS NOT NULL AND NOT isnan(roc_auc)
),
counts AS (SELECT run_id, count(*) AS n_trials FROM t GROUP BY run_id),
best AS (
  SELECT ranked.run_id, ranked.model_name, ranked.trial, ranked.n_estimators, ranked.max_depth,
         ranked.min_samples_split, ranked.roc_auc, counts.n_trials
  FROM ranked JOIN counts ON ranked.run_id = counts.run_id WHERE pos = 1
),
points AS (
  SELECT n_estimators, max_depth, min_samples_split, count(*) AS n_trials, count(DISTINCT run_id) AS n_runs,
         count(*) FILTER (WHERE roc_auc IS NULL OR isnan(roc_auc)) AS n_failed,
         avg(roc_auc) FILTER (WHERE roc_auc IS NOT NULL AND NOT isnan(roc_auc)) AS mean_auc
  FROM t GROUP BY n_estimators, max_depth, min_samples_split
),
wins AS (SELECT n_estimators, max_depth, min_samples_split, count(*) AS n_best FROM best
         GROUP BY n_estimators, max_depth, min_samples_split)
SELECT points.n_estimators, points.max_depth, points.min_samples_split, points.n_trials, points.n_runs,
       points.n_failed, points.mean_auc, coalesce(wins.n_best, 0) AS n_best
FROM points LEFT JOIN wins ON points.n_estimators = wins.n_estimators AND points.max_depth = wins.max_depth
  AND points.min_samples_split = wins.min_samples_split
