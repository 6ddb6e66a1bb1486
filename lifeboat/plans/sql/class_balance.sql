WITH d AS (SELECT DISTINCT * FROM manifest),
latest AS (SELECT PassengerId, max(loaded_at) AS l FROM manifest GROUP BY PassengerId),
top AS (SELECT d.* FROM d JOIN latest ON d.PassengerId = latest.PassengerId AND d.loaded_at = latest.l),
single AS (SELECT PassengerId FROM top GROUP BY PassengerId HAVING count(*) = 1),
cur AS (SELECT top.* FROM top JOIN single ON top.PassengerId = single.PassengerId)
SELECT Survived AS label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM cur GROUP BY Survived
