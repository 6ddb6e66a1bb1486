WITH d AS (SELECT DISTINCT * FROM manifest),
latest AS (SELECT PassengerId, max(loaded_at) AS l FROM manifest GROUP BY PassengerId),
top AS (SELECT d.* FROM d JOIN latest ON d.PassengerId = latest.PassengerId AND d.loaded_at = latest.l),
single AS (SELECT PassengerId FROM top GROUP BY PassengerId HAVING count(*) = 1),
cur AS (SELECT top.* FROM top JOIN single ON top.PassengerId = single.PassengerId)
SELECT CASE WHEN strpos(Name, 'Mr.') > 0 THEN 'Mr' WHEN strpos(Name, 'Mrs.') > 0 THEN 'Mrs'
       WHEN strpos(Name, 'Miss.') > 0 THEN 'Miss' WHEN strpos(Name, 'Master.') > 0 THEN 'Master'
       ELSE 'Other' END AS title, count(*) AS n_labelled, count(*) FILTER (WHERE Survived = 1) AS n_survived,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate
FROM cur WHERE Survived IN (0, 1) GROUP BY 1
