SELECT PassengerId, loaded_at, Sex, CASE WHEN Sex = 'male' THEN 1 ELSE 0 END AS Sex_male
FROM manifest
