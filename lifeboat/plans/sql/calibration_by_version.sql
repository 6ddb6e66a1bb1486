WITH ev AS (
  SELECT model_name, model_version, label, probability FROM scoring_log
  WHERE status = 'ok' AND label IS NOT NULL AND prediction IS NOT NULL AND probability IS NOT NULL
    AND NOT isnan(probability)
)
SELECT model_name, model_version,
       CAST(least(greatest(floor(probability * 10), 0), 9) AS INTEGER) AS bin,
       count(*) AS n, avg(probability) AS mean_probability,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM ev GROUP BY ALL
