WITH d AS (SELECT DISTINCT * FROM manifest),
latest AS (SELECT PassengerId, max(loaded_at) AS l FROM manifest GROUP BY PassengerId),
top AS (SELECT d.* FROM d JOIN latest ON d.PassengerId = latest.PassengerId AND d.loaded_at = latest.l),
single AS (SELECT PassengerId FROM top GROUP BY PassengerId HAVING count(*) = 1),
cur AS (SELECT top.* FROM top JOIN single ON top.PassengerId = single.PassengerId)
SELECT * FROM (SELECT PassengerId, list_sort(list_filter([
    CASE WHEN NOT isnan(Age) AND (Age < 0 OR Age > 120) THEN 'Age' END,
    CASE WHEN Embarked NOT IN ('C', 'Q', 'S') THEN 'Embarked' END,
    CASE WHEN NOT isnan(Fare) AND Fare < 0 THEN 'Fare' END,
    CASE WHEN Parch IS NULL OR Parch < 0 THEN 'Parch' END,
    CASE WHEN Pclass IS NULL OR Pclass NOT IN (1, 2, 3) THEN 'Pclass' END,
    CASE WHEN Sex IS NULL OR Sex NOT IN ('male', 'female') THEN 'Sex' END,
    CASE WHEN SibSp IS NULL OR SibSp < 0 THEN 'SibSp' END,
    CASE WHEN Survived IS NULL OR Survived NOT IN (0, 1) THEN 'Survived' END], lambda x: x IS NOT NULL)) AS reasons
FROM cur) q
WHERE len(reasons) > 0
