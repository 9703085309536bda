-- Exact p50/p90/p99 (value at rank ceil(P/100 * n)) of four latency measures per day and version.
WITH t AS (SELECT CAST(timezone('UTC', timestamp_start) AS DATE) AS day, graph_version, total_latency_ms,
                  graph_latency_ms, time_to_first_token_ms, evaluation_latency_ms FROM turn_log),
s AS (SELECT day, graph_version, m, v / 1000.0 AS v
      FROM t UNPIVOT (v FOR m IN (total_latency_ms, graph_latency_ms, time_to_first_token_ms, evaluation_latency_ms))),
r AS (SELECT day, graph_version, m, v, ROW_NUMBER() OVER (PARTITION BY day, graph_version, m ORDER BY v) AS rn,
             COUNT(*) OVER (PARTITION BY day, graph_version, m) AS n FROM s WHERE v IS NOT NULL),
p AS (SELECT day, graph_version, m,
             MAX(v) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50,
             MAX(v) FILTER (WHERE rn = (90 * n + 99) // 100) AS p90,
             MAX(v) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99
      FROM r GROUP BY day, graph_version, m),
g AS (SELECT DISTINCT day, graph_version FROM t)
SELECT g.day, g.graph_version,
       MAX(p50) FILTER (WHERE m = 'total_latency_ms') AS total_p50, MAX(p90) FILTER (WHERE m = 'total_latency_ms') AS total_p90,
       MAX(p99) FILTER (WHERE m = 'total_latency_ms') AS total_p99,
       MAX(p50) FILTER (WHERE m = 'graph_latency_ms') AS graph_p50, MAX(p90) FILTER (WHERE m = 'graph_latency_ms') AS graph_p90,
       MAX(p99) FILTER (WHERE m = 'graph_latency_ms') AS graph_p99,
       MAX(p50) FILTER (WHERE m = 'time_to_first_token_ms') AS ttft_p50, MAX(p90) FILTER (WHERE m = 'time_to_first_token_ms') AS ttft_p90,
       MAX(p99) FILTER (WHERE m = 'time_to_first_token_ms') AS ttft_p99,
       MAX(p50) FILTER (WHERE m = 'evaluation_latency_ms') AS evaluation_p50,
       MAX(p90) FILTER (WHERE m = 'evaluation_latency_ms') AS evaluation_p90,
       MAX(p99) FILTER (WHERE m = 'evaluation_latency_ms') AS evaluation_p99
FROM g LEFT JOIN p ON p.day IS NOT DISTINCT FROM g.day AND p.graph_version IS NOT DISTINCT FROM g.graph_version
GROUP BY g.day, g.graph_version
