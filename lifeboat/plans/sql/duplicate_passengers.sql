WITH g AS (
  SELECT PassengerId, count(*) AS n_rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM manifest GROUP BY PassengerId HAVING count(*) > 1
), nd AS (
  SELECT PassengerId, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM manifest) x GROUP BY PassengerId
), vals AS (
  SELECT PassengerId,
    count(DISTINCT Survived) + max(CASE WHEN Survived IS NULL THEN 1 ELSE 0 END) AS Survived,
    count(DISTINCT Pclass) + max(CASE WHEN Pclass IS NULL THEN 1 ELSE 0 END) AS Pclass,
    count(DISTINCT Name) + max(CASE WHEN Name IS NULL THEN 1 ELSE 0 END) AS Name,
    count(DISTINCT Sex) + max(CASE WHEN Sex IS NULL THEN 1 ELSE 0 END) AS Sex,
    count(DISTINCT Age) + max(CASE WHEN Age IS NULL THEN 1 ELSE 0 END) AS Age,
    count(DISTINCT SibSp) + max(CASE WHEN SibSp IS NULL THEN 1 ELSE 0 END) AS SibSp,
    count(DISTINCT Parch) + max(CASE WHEN Parch IS NULL THEN 1 ELSE 0 END) AS Parch,
    count(DISTINCT Ticket) + max(CASE WHEN Ticket IS NULL THEN 1 ELSE 0 END) AS Ticket,
    count(DISTINCT Fare) + max(CASE WHEN Fare IS NULL THEN 1 ELSE 0 END) AS Fare,
    count(DISTINCT Cabin) + max(CASE WHEN Cabin IS NULL THEN 1 ELSE 0 END) AS Cabin,
    count(DISTINCT Embarked) + max(CASE WHEN Embarked IS NULL THEN 1 ELSE 0 END) AS Embarked
  FROM manifest GROUP BY PassengerId
)
SELECT g.PassengerId, g.n_rows, nd.n_distinct, g.first_loaded_at, g.last_loaded_at,
       list_sort(list_filter([
         CASE WHEN vals.Age > 1 THEN 'Age' END, CASE WHEN vals.Cabin > 1 THEN 'Cabin' END,
         CASE WHEN vals.Embarked > 1 THEN 'Embarked' END, CASE WHEN vals.Fare > 1 THEN 'Fare' END,
         CASE WHEN vals.Name > 1 THEN 'Name' END, CASE WHEN vals.Parch > 1 THEN 'Parch' END,
         CASE WHEN vals.Pclass > 1 THEN 'Pclass' END, CASE WHEN vals.Sex > 1 THEN 'Sex' END,
         CASE WHEN vals.SibSp > 1 THEN 'SibSp' END, CASE WHEN vals.Survived > 1 THEN 'Survived' END,
         CASE WHEN vals.Ticket > 1 THEN 'Ticket' END], lambda x: x IS NOT NULL)) AS changed
FROM g JOIN nd ON g.PassengerId = nd.PassengerId JOIN vals ON g.PassengerId = vals.PassengerId
