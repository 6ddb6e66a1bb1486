WITH m AS (
  SELECT median(CASE WHEN NOT isnan(Age) THEN Age END) AS age_median,
         median(CASE WHEN NOT isnan(Fare) THEN Fare END) AS fare_median
  FROM manifest
)
SELECT PassengerId, loaded_at,
       CASE WHEN Age IS NULL OR isnan(Age) THEN m.age_median ELSE Age END AS Age,
       CASE WHEN Fare IS NULL OR isnan(Fare) THEN m.fare_median ELSE Fare END AS Fare
FROM manifest, m
