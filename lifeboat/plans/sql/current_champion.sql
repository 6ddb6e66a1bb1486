WITH champ AS (
  SELECT model_name, version, set_at, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY seq DESC) AS pos
    FROM model_aliases WHERE alias = 'Champion') e
  WHERE pos = 1
)
SELECT champ.model_name, champ.version, champ.set_at, champ.seq,
       EXISTS (SELECT 1 FROM model_versions v WHERE v.model_name = champ.model_name AND v.version = champ.version) AS registered
FROM champ WHERE champ.version IS NOT NULL
