SELECT PassengerId, Survived, Pclass, Name, Sex,
       CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age,
       SibSp, Parch, Ticket,
       CASE WHEN isnan(Fare) THEN NULL ELSE Fare END AS Fare,
       Cabin, Embarked, source_file, loaded_at
FROM manifest
