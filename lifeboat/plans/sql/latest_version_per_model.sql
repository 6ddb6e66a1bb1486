WITH v AS (SELECT DISTINCT * FROM model_versions),
top AS (SELECT model_name, max(version) AS version, count(DISTINCT version) AS n_versions FROM v GROUP BY model_name)
SELECT top.model_name, top.version, v.status, v.created_at, v.artifact_path, top.n_versions
FROM top JOIN v ON top.model_name = v.model_name AND top.version = v.version
