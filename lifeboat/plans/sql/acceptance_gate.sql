WITH ev AS (
  SELECT model_name, model_version, label, prediction, probability FROM scoring_log
  WHERE status = 'ok' AND label IS NOT NULL AND prediction IS NOT NULL AND probability IS NOT NULL
    AND NOT isnan(probability)
), cm AS (
  SELECT model_name, model_version,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) AS n
  FROM ev GROUP BY model_name, model_version
), s AS (
  SELECT model_name, model_version, probability,
         count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
  FROM ev GROUP BY model_name, model_version, probability
), r AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY model_name, model_version ORDER BY probability
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s
), auc AS (
  SELECT model_name, model_version,
         CASE WHEN sum(p) > 0 AND sum(n) > 0
              THEN sum(p * (below + n / 2.0)) / (CAST(sum(p) AS DOUBLE) * sum(n)) END AS roc_auc
  FROM r GROUP BY model_name, model_version
), wide AS (
  SELECT cm.model_name, cm.model_version,
         (tp + tn) / CAST(n AS DOUBLE) AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / CAST(tp + fp AS DOUBLE) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / CAST(tp + fn AS DOUBLE) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / CAST(2 * tp + fp + fn AS DOUBLE) END AS f1_score,
         auc.roc_auc
  FROM cm JOIN auc ON cm.model_name = auc.model_name AND cm.model_version = auc.model_version
), report AS (
  SELECT model_name, model_version, 'accuracy' AS metric, accuracy AS value FROM wide
  UNION ALL SELECT model_name, model_version, 'precision', precision FROM wide
  UNION ALL SELECT model_name, model_version, 'recall', recall FROM wide
  UNION ALL SELECT model_name, model_version, 'f1_score', f1_score FROM wide
  UNION ALL SELECT model_name, model_version, 'roc_auc', roc_auc FROM wide
), thresholds AS (
  SELECT * FROM (VALUES ('accuracy', 0.70), ('precision', 0.65), ('recall', 0.60), ('f1_score', 0.65),
                        ('roc_auc', 0.75)) t(metric, threshold)
), checked AS (
  SELECT report.*, CAST(thresholds.threshold AS DOUBLE) AS threshold,
         coalesce(report.value IS NOT NULL AND NOT isnan(report.value) AND report.value >= thresholds.threshold, false) AS passed
  FROM report JOIN thresholds ON report.metric = thresholds.metric
)
SELECT model_name, model_version, metric, value, threshold, passed,
       bool_and(passed) OVER (PARTITION BY model_name, model_version) AS all_passed
FROM checked
