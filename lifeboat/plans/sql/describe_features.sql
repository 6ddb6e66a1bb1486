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
SELECT 'label' AS column, count(label) AS count, avg(CAST(label AS DOUBLE)) AS mean, stddev_samp(CAST(label AS DOUBLE)) AS stddev, CAST(min(label) AS DOUBLE) AS min, CAST(max(label) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Pclass' AS column, count(Pclass) AS count, avg(CAST(Pclass AS DOUBLE)) AS mean, stddev_samp(CAST(Pclass AS DOUBLE)) AS stddev, CAST(min(Pclass) AS DOUBLE) AS min, CAST(max(Pclass) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Sex_male' AS column, count(Sex_male) AS count, avg(CAST(Sex_male AS DOUBLE)) AS mean, stddev_samp(CAST(Sex_male AS DOUBLE)) AS stddev, CAST(min(Sex_male) AS DOUBLE) AS min, CAST(max(Sex_male) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Age' AS column, count(Age) AS count, avg(CAST(Age AS DOUBLE)) AS mean, stddev_samp(CAST(Age AS DOUBLE)) AS stddev, CAST(min(Age) AS DOUBLE) AS min, CAST(max(Age) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Is_Child' AS column, count(Is_Child) AS count, avg(CAST(Is_Child AS DOUBLE)) AS mean, stddev_samp(CAST(Is_Child AS DOUBLE)) AS stddev, CAST(min(Is_Child) AS DOUBLE) AS min, CAST(max(Is_Child) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Is_Teen' AS column, count(Is_Teen) AS count, avg(CAST(Is_Teen AS DOUBLE)) AS mean, stddev_samp(CAST(Is_Teen AS DOUBLE)) AS stddev, CAST(min(Is_Teen) AS DOUBLE) AS min, CAST(max(Is_Teen) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Is_Senior' AS column, count(Is_Senior) AS count, avg(CAST(Is_Senior AS DOUBLE)) AS mean, stddev_samp(CAST(Is_Senior AS DOUBLE)) AS stddev, CAST(min(Is_Senior) AS DOUBLE) AS min, CAST(max(Is_Senior) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'SibSp' AS column, count(SibSp) AS count, avg(CAST(SibSp AS DOUBLE)) AS mean, stddev_samp(CAST(SibSp AS DOUBLE)) AS stddev, CAST(min(SibSp) AS DOUBLE) AS min, CAST(max(SibSp) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Parch' AS column, count(Parch) AS count, avg(CAST(Parch AS DOUBLE)) AS mean, stddev_samp(CAST(Parch AS DOUBLE)) AS stddev, CAST(min(Parch) AS DOUBLE) AS min, CAST(max(Parch) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'FamilySize' AS column, count(FamilySize) AS count, avg(CAST(FamilySize AS DOUBLE)) AS mean, stddev_samp(CAST(FamilySize AS DOUBLE)) AS stddev, CAST(min(FamilySize) AS DOUBLE) AS min, CAST(max(FamilySize) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'IsAlone' AS column, count(IsAlone) AS count, avg(CAST(IsAlone AS DOUBLE)) AS mean, stddev_samp(CAST(IsAlone AS DOUBLE)) AS stddev, CAST(min(IsAlone) AS DOUBLE) AS min, CAST(max(IsAlone) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Fare' AS column, count(Fare) AS count, avg(CAST(Fare AS DOUBLE)) AS mean, stddev_samp(CAST(Fare AS DOUBLE)) AS stddev, CAST(min(Fare) AS DOUBLE) AS min, CAST(max(Fare) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Fare_log' AS column, count(Fare_log) AS count, avg(CAST(Fare_log AS DOUBLE)) AS mean, stddev_samp(CAST(Fare_log AS DOUBLE)) AS stddev, CAST(min(Fare_log) AS DOUBLE) AS min, CAST(max(Fare_log) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Embarked_C' AS column, count(Embarked_C) AS count, avg(CAST(Embarked_C AS DOUBLE)) AS mean, stddev_samp(CAST(Embarked_C AS DOUBLE)) AS stddev, CAST(min(Embarked_C) AS DOUBLE) AS min, CAST(max(Embarked_C) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Embarked_Q' AS column, count(Embarked_Q) AS count, avg(CAST(Embarked_Q AS DOUBLE)) AS mean, stddev_samp(CAST(Embarked_Q AS DOUBLE)) AS stddev, CAST(min(Embarked_Q) AS DOUBLE) AS min, CAST(max(Embarked_Q) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Embarked_S' AS column, count(Embarked_S) AS count, avg(CAST(Embarked_S AS DOUBLE)) AS mean, stddev_samp(CAST(Embarked_S AS DOUBLE)) AS stddev, CAST(min(Embarked_S) AS DOUBLE) AS min, CAST(max(Embarked_S) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'HasCabin' AS column, count(HasCabin) AS count, avg(CAST(HasCabin AS DOUBLE)) AS mean, stddev_samp(CAST(HasCabin AS DOUBLE)) AS stddev, CAST(min(HasCabin) AS DOUBLE) AS min, CAST(max(HasCabin) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'PassengerId' AS column, count(PassengerId) AS count, avg(CAST(PassengerId AS DOUBLE)) AS mean, stddev_samp(CAST(PassengerId AS DOUBLE)) AS stddev, CAST(min(PassengerId) AS DOUBLE) AS min, CAST(max(PassengerId) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Title_Mr' AS column, count(Title_Mr) AS count, avg(CAST(Title_Mr AS DOUBLE)) AS mean, stddev_samp(CAST(Title_Mr AS DOUBLE)) AS stddev, CAST(min(Title_Mr) AS DOUBLE) AS min, CAST(max(Title_Mr) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Title_Mrs' AS column, count(Title_Mrs) AS count, avg(CAST(Title_Mrs AS DOUBLE)) AS mean, stddev_samp(CAST(Title_Mrs AS DOUBLE)) AS stddev, CAST(min(Title_Mrs) AS DOUBLE) AS min, CAST(max(Title_Mrs) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Title_Miss' AS column, count(Title_Miss) AS count, avg(CAST(Title_Miss AS DOUBLE)) AS mean, stddev_samp(CAST(Title_Miss AS DOUBLE)) AS stddev, CAST(min(Title_Miss) AS DOUBLE) AS min, CAST(max(Title_Miss) AS DOUBLE) AS max FROM feat
UNION ALL SELECT 'Title_Master' AS column, count(Title_Master) AS count, avg(CAST(Title_Master AS DOUBLE)) AS mean, stddev_samp(CAST(Title_Master AS DOUBLE)) AS stddev, CAST(min(Title_Master) AS DOUBLE) AS min, CAST(max(Title_Master) AS DOUBLE) AS max FROM feat
