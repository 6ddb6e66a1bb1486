WITH feat AS (
  SELECT CAST(Survived AS INTEGER) AS label, CAST(Pclass AS INTEGER) AS Pclass,
         CASE WHEN Sex = 'male' THEN 1 ELSE 0 END AS Sex_male,
         CASE WHEN NOT isnan(Age) THEN Age END AS Age,
         CASE WHEN NOT isnan(Age) AND Age < 12 THEN 1 ELSE 0 END AS Is_Child,
         CASE WHEN NOT isnan(Age) AND Age >= 12 AND Age < 18 THEN 1 ELSE 0 END AS Is_Teen,
         CASE WHEN NOT isnan(Age) AND Age >= 60 THEN 1 ELSE 0 END AS Is_Senior,
         CAST(SibSp AS INTEGER) AS SibSp, CAST(Parch AS INTEGER) AS Parch,
         SibSp + Parch + 1 AS FamilySize,
         CASE WHEN SibSp + Parch = 0 THEN 1 ELSE 0 END AS IsAlone,
         CASE WHEN NOT isnan(Fare) THEN Fare END AS Fare,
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
  , CAST(timezone('UTC', loaded_at) AS DATE) AS day
  FROM manifest
),
long AS (
  SELECT day, unnest(['Pclass', 'Sex_male', 'Age', 'Is_Child', 'Is_Teen', 'Is_Senior', 'SibSp', 'Parch', 'FamilySize', 'IsAlone', 'Fare', 'Fare_log', 'Embarked_C', 'Embarked_Q', 'Embarked_S', 'HasCabin', 'Title_Mr', 'Title_Mrs', 'Title_Miss', 'Title_Master']) AS col,
         unnest([CAST(Pclass AS DOUBLE), CAST(Sex_male AS DOUBLE), CAST(Age AS DOUBLE), CAST(Is_Child AS DOUBLE), CAST(Is_Teen AS DOUBLE), CAST(Is_Senior AS DOUBLE), CAST(SibSp AS DOUBLE), CAST(Parch AS DOUBLE), CAST(FamilySize AS DOUBLE), CAST(IsAlone AS DOUBLE), CAST(Fare AS DOUBLE), CAST(Fare_log AS DOUBLE), CAST(Embarked_C AS DOUBLE), CAST(Embarked_Q AS DOUBLE), CAST(Embarked_S AS DOUBLE), CAST(HasCabin AS DOUBLE), CAST(Title_Mr AS DOUBLE), CAST(Title_Mrs AS DOUBLE), CAST(Title_Miss AS DOUBLE), CAST(Title_Master AS DOUBLE)]) AS v
  FROM feat
),
per_day AS (
  SELECT day, col, count(*) AS n_rows, 1.0 - count(v) / count(*) AS null_share, avg(v) AS mean
  FROM long GROUP BY day, col
),
overall AS (SELECT col, avg(v) AS overall_mean FROM long GROUP BY col)
SELECT per_day.day, per_day.col AS "column", n_rows, null_share, mean, overall_mean, mean - overall_mean AS drift
FROM per_day JOIN overall ON per_day.col = overall.col
