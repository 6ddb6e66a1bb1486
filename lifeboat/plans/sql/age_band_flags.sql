WITH a AS (SELECT PassengerId, loaded_at, Age, CASE WHEN isnan(Age) THEN NULL ELSE Age END AS v FROM manifest)
SELECT PassengerId, loaded_at, Age,
       CASE WHEN v < 12 THEN 1 ELSE 0 END AS Is_Child,
       CASE WHEN v >= 12 AND v < 18 THEN 1 ELSE 0 END AS Is_Teen,
       CASE WHEN v >= 60 THEN 1 ELSE 0 END AS Is_Senior
FROM a
