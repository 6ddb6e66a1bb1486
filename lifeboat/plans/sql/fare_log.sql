WITH f AS (SELECT PassengerId, loaded_at,
                  CASE WHEN Fare IS NULL OR isnan(Fare) THEN 14.45 ELSE Fare END AS Fare FROM manifest)
SELECT PassengerId, loaded_at, Fare, CASE WHEN Fare > -1 THEN ln(1 + Fare) END AS Fare_log
FROM f
