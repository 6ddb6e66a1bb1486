WITH d AS (SELECT DISTINCT * FROM manifest),
latest AS (SELECT PassengerId, max(loaded_at) AS l FROM manifest GROUP BY PassengerId),
top AS (SELECT d.* FROM d JOIN latest ON d.PassengerId = latest.PassengerId AND d.loaded_at = latest.l),
single AS (SELECT PassengerId FROM top GROUP BY PassengerId HAVING count(*) = 1),
cur AS (SELECT top.* FROM top JOIN single ON top.PassengerId = single.PassengerId),
feat AS (
  SELECT CAST(Survived AS INTEGER) AS label, CAST(Pclass AS INTEGER) AS Pclass,
         CASE WHEN Sex = 'male' THEN 1 ELSE 0 END AS Sex_male,
         CASE WHEN Age IS NULL OR isnan(Age) THEN 28.0 ELSE Age END AS Age,
         CASE WHEN NOT isnan(Age) AND Age < 12 THEN 1 ELSE 0 END AS Is_Child,
         CASE WHEN NOT isnan(Age) AND Age >= 12 AND Age < 18 THEN 1 ELSE 0 END AS Is_Teen,
         CASE WHEN NOT isnan(Age) AND Age >= 60 THEN 1 ELSE 0 END AS Is_Senior,
         CAST(SibSp AS INTEGER) AS SibSp, CAST(Parch AS INTEGER) AS Parch,
         SibSp + Parch + 1 AS FamilySize,
         CASE WHEN SibSp + Parch = 0 THEN 1 ELSE 0 END AS IsAlone,
         CASE WHEN Fare IS NULL OR isnan(Fare) THEN 14.45 ELSE Fare END AS Fare,
         CASE WHEN (CASE WHEN Fare IS NULL OR isnan(Fare) THEN 14.45 ELSE Fare END) > -1
              THEN ln(1 + (CASE WHEN Fare IS NULL OR isnan(Fare) THEN 14.45 ELSE Fare END)) END AS Fare_log,
         CASE WHEN Embarked = 'C' THEN 1 ELSE 0 END AS Embarked_C,
         CASE WHEN Embarked = 'Q' THEN 1 ELSE 0 END AS Embarked_Q,
         CASE WHEN Embarked = 'S' THEN 1 ELSE 0 END AS Embarked_S,
         CASE WHEN Cabin IS NOT NULL THEN 1 ELSE 0 END AS HasCabin,
         PassengerId,
         CASE WHEN strpos(Name, 'Mr.') > 0 THEN 1 ELSE 0 END AS Title_Mr,
         CASE WHEN strpos(Name, 'Mr.') = 0 AND strpos(Name, 'Mrs.') > 0 THEN 1 ELSE 0 END AS Title_Mrs,
         CASE WHEN strpos(Name, 'Mr.') = 0 AND strpos(Name, 'Mrs.') = 0 AND strpos(Name, 'Miss.') > 0
              THEN 1 ELSE 0 END AS Title_Miss,
         CASE WHEN strpos(Name, 'Mr.') = 0 AND strpos(Name, 'Mrs.') = 0 AND strpos(Name, 'Miss.') = 0
                   AND strpos(Name, 'Master.') > 0 THEN 1 ELSE 0 END AS Title_Master
  FROM cur
)
SELECT PassengerId, [CAST(Pclass AS DOUBLE), CAST(Sex_male AS DOUBLE), CAST(Age AS DOUBLE), CAST(Is_Child AS DOUBLE), CAST(Is_Teen AS DOUBLE), CAST(Is_Senior AS DOUBLE), CAST(SibSp AS DOUBLE), CAST(Parch AS DOUBLE), CAST(FamilySize AS DOUBLE), CAST(IsAlone AS DOUBLE), CAST(Fare AS DOUBLE), CAST(Fare_log AS DOUBLE), CAST(Embarked_C AS DOUBLE), CAST(Embarked_Q AS DOUBLE), CAST(Embarked_S AS DOUBLE), CAST(HasCabin AS DOUBLE), CAST(Title_Mr AS DOUBLE), CAST(Title_Mrs AS DOUBLE), CAST(Title_Miss AS DOUBLE), CAST(Title_Master AS DOUBLE)] AS features
FROM feat WHERE Pclass IS NOT NULL AND Sex_male IS NOT NULL AND Age IS NOT NULL AND Is_Child IS NOT NULL AND Is_Teen IS NOT NULL AND Is_Senior IS NOT NULL AND SibSp IS NOT NULL AND Parch IS NOT NULL AND FamilySize IS NOT NULL AND IsAlone IS NOT NULL AND Fare IS NOT NULL AND Fare_log IS NOT NULL AND Embarked_C IS NOT NULL AND Embarked_Q IS NOT NULL AND Embarked_S IS NOT NULL AND HasCabin IS NOT NULL AND Title_Mr IS NOT NULL AND Title_Mrs IS NOT NULL AND Title_Miss IS NOT NULL AND Title_Master IS NOT NULL
