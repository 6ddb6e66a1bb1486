SELECT PassengerId, loaded_at,
       CASE WHEN Age IS NULL OR isnan(Age) THEN 28.0 ELSE Age END AS Age,
       CASE WHEN Fare IS NULL OR isnan(Fare) THEN 14.45 ELSE Fare END AS Fare
FROM manifest
