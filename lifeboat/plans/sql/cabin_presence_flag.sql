SELECT PassengerId, loaded_at, Cabin, CASE WHEN Cabin IS NOT NULL THEN 1 ELSE 0 END AS HasCabin
FROM manifest
