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
)
SELECT * FROM best
