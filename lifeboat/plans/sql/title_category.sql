WITH t AS (
  SELECT PassengerId, loaded_at, Name,
         CASE WHEN strpos(Name, 'Mr.') > 0 THEN 'Mr'
              WHEN strpos(Name, 'Mrs.') > 0 THEN 'Mrs'
              WHEN strpos(Name, 'Miss.') > 0 THEN 'Miss'
              WHEN strpos(Name, 'Master.') > 0 THEN 'Master'
              ELSE 'Other' END AS Title
  FROM manifest
)
SELECT PassengerId, loaded_at, Name, Title,
       CASE WHEN Title = 'Mr' THEN 1 ELSE 0 END AS Title_Mr,
       CASE WHEN Title = 'Mrs' THEN 1 ELSE 0 END AS Title_Mrs,
       CASE WHEN Title = 'Miss' THEN 1 ELSE 0 END AS Title_Miss,
       CASE WHEN Title = 'Master' THEN 1 ELSE 0 END AS Title_Master
FROM t
