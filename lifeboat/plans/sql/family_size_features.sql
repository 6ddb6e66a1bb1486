SELECT PassengerId, loaded_at, SibSp, Parch, SibSp + Parch + 1 AS FamilySize,
       CASE WHEN SibSp + Parch = 0 THEN 1 ELSE 0 END AS IsAlone
FROM manifest
