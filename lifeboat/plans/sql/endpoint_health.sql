SELECT endpoint, timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS hour, count(*) AS n_requests,
       count(*) FILTER (WHERE status <> 'ok') AS n_failed,
       count(*) FILTER (WHERE status <> 'ok') / CAST(count(*) AS DOUBLE) AS failure_rate,
       quantile_disc(latency_ms, 0.5) FILTER (WHERE status = 'ok') AS latency_p50,
       quantile_disc(latency_ms, 0.95) FILTER (WHERE status = 'ok') AS latency_p95,
       quantile_disc(latency_ms, 0.99) FILTER (WHERE status = 'ok') AS latency_p99
FROM scoring_log GROUP BY ALL
