SELECT PassengerId, loaded_at, Embarked,
       CASE WHEN Embarked = 'C' THEN 1 ELSE 0 END AS Embarked_C,
       CASE WHEN Embarked = 'Q' THEN 1 ELSE 0 END AS Embarked_Q,
       CASE WHEN Embarked = 'S' THEN 1 ELSE 0 END AS Embarked_S
FROM manifest
