WITH champions AS (
  SELECT l.request_id, arg_max(struct_pack(v := a.version), a.seq).v AS champion, l.model_name, l.model_version, l.requested_at
  FROM scoring_log AS l LEFT JOIN model_aliases AS a
    ON a.model_name = l.model_name AND a.alias = 'Champion' AND a.set_at <= l.requested_at
  GROUP BY l.request_id, l.model_name, l.model_version, l.requested_at
)
SELECT model_name, model_version, count(*) AS n_requests,
       count(*) FILTER (WHERE champion = model_version) AS n_champion,
       count(*) FILTER (WHERE champion <> model_version) AS n_other,
       count(*) FILTER (WHERE champion IS NULL) AS n_none,
       max(requested_at) FILTER (WHERE champion <> model_version) AS last_other_at
FROM champions GROUP BY model_name, model_version
