WITH champ AS (
  SELECT model_name, version, set_at, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY seq DESC) AS pos
    FROM model_aliases WHERE alias = 'Champion') e
  WHERE pos = 1
),
v AS (SELECT DISTINCT model_name, version, status, artifact_path FROM model_versions),
latest AS (SELECT model_name, max(version) AS version FROM v GROUP BY model_name),
chosen AS (
  SELECT latest.model_name,
         CASE WHEN reg.version IS NOT NULL THEN reg.version ELSE latest.version END AS version,
         CASE WHEN reg.version IS NOT NULL THEN 'alias' ELSE 'latest' END AS source
  FROM latest LEFT JOIN (
    SELECT champ.model_name, champ.version FROM champ JOIN v ON champ.model_name = v.model_name AND champ.version = v.version
  ) reg ON latest.model_name = reg.model_name
)
SELECT chosen.model_name, chosen.version, chosen.source, v.status, v.artifact_path
FROM chosen LEFT JOIN v ON chosen.model_name = v.model_name AND chosen.version = v.version
