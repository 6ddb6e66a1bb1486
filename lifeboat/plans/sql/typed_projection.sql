SELECT PassengerId, loaded_at, CAST(Survived AS INTEGER) AS label, CAST(Pclass AS INTEGER) AS Pclass,
       CAST(SibSp AS INTEGER) AS SibSp, CAST(Parch AS INTEGER) AS Parch
FROM manifest
