WITH ev AS (
  SELECT model_name, model_version, label, probability AS p FROM scoring_log
  WHERE status = 'ok' AND label IS NOT NULL AND prediction IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
), candidates AS (
  SELECT DISTINCT model_name, model_version, p AS threshold FROM ev
), tried AS (
  SELECT c.model_name, c.model_version, threshold,
         count(*) FILTER (WHERE label = 1 AND p >= threshold) AS tp,
         count(*) FILTER (WHERE label = 0 AND p >= threshold) AS fp,
         count(*) FILTER (WHERE label = 1 AND p < threshold) AS fn,
         count(*) FILTER (WHERE label = 1 AND p > 0.5) AS tp5,
         count(*) FILTER (WHERE label = 0 AND p > 0.5) AS fp5
  FROM candidates AS c JOIN ev ON c.model_name = ev.model_name AND c.model_version = ev.model_version
  GROUP BY ALL
), scored AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / CAST(tp + fp AS DOUBLE) END AS precision,
         tp / CAST(tp + fn AS DOUBLE) AS recall, 2 * tp / CAST(2 * tp + fp + fn AS DOUBLE) AS f1_score,
         2 * tp5 / CAST(tp5 + fp5 + tp + fn AS DOUBLE) AS default_f1
  FROM tried WHERE tp + fn > 0
)
SELECT model_name, model_version, threshold, precision, recall, f1_score, default_f1 FROM scored
QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY f1_score DESC, threshold DESC) = 1
