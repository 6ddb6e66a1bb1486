WITH m AS (SELECT * FROM manifest)
SELECT 'PassengerId' AS column, count(*) AS n_rows, count(*) - count(PassengerId) AS n_null, 0 AS n_nan, 0 AS n_invalid FROM m
UNION ALL SELECT 'Survived', count(*), count(*) - count(Survived), 0, count(*) FILTER (WHERE Survived NOT IN (0, 1)) FROM m
UNION ALL SELECT 'Pclass', count(*), count(*) - count(Pclass), 0, count(*) FILTER (WHERE Pclass NOT IN (1, 2, 3)) FROM m
UNION ALL SELECT 'Name', count(*), count(*) - count(Name), 0, 0 FROM m
UNION ALL SELECT 'Sex', count(*), count(*) - count(Sex), 0, count(*) FILTER (WHERE Sex NOT IN ('male', 'female')) FROM m
UNION ALL SELECT 'Age', count(*), count(*) - count(Age), count(*) FILTER (WHERE isnan(Age)),
                 count(*) FILTER (WHERE NOT isnan(Age) AND (Age < 0 OR Age > 120)) FROM m
UNION ALL SELECT 'SibSp', count(*), count(*) - count(SibSp), 0, count(*) FILTER (WHERE SibSp < 0) FROM m
UNION ALL SELECT 'Parch', count(*), count(*) - count(Parch), 0, count(*) FILTER (WHERE Parch < 0) FROM m
UNION ALL SELECT 'Ticket', count(*), count(*) - count(Ticket), 0, 0 FROM m
UNION ALL SELECT 'Fare', count(*), count(*) - count(Fare), count(*) FILTER (WHERE isnan(Fare)),
                 count(*) FILTER (WHERE NOT isnan(Fare) AND Fare < 0) FROM m
UNION ALL SELECT 'Cabin', count(*), count(*) - count(Cabin), 0, 0 FROM m
UNION ALL SELECT 'Embarked', count(*), count(*) - count(Embarked), 0, count(*) FILTER (WHERE Embarked NOT IN ('C', 'Q', 'S')) FROM m
