-- Per version: exact graph-latency percentiles, average cost, success, and differences from i1.0.0.
WITH t AS (
  SELECT graph_version, graph_latency_ms,
         CASE WHEN graph_version = 'i1.0.0' THEN
                (graph_total_prompt_tokens + eval_total_prompt_tokens) / 1e6 * 0.4
              + (graph_total_completion_tokens + eval_total_completion_tokens) / 1e6 * 1.6
              WHEN graph_version = 'i1.0.1' THEN
                graph_total_prompt_tokens / 1e6 * 0.15 + eval_total_prompt_tokens / 1e6 * 0.04
              + graph_total_completion_tokens / 1e6 * 0.6 + eval_total_completion_tokens / 1e6 * 0.15
         END AS cost,
         len([x FOR x IN coalesce(evaluations, []) IF x.overall_success]) AS n_true,
         len([x FOR x IN coalesce(evaluations, []) IF x.overall_success IS NOT NULL]) AS n_judged
  FROM turn_log),
b AS (SELECT graph_version, COUNT(*) AS turns, AVG(cost) AS avg_cost,
             ROUND(100.0 * SUM(n_true) / NULLIF(SUM(n_judged), 0), 2) AS overall_success_pct
      FROM t GROUP BY graph_version),
r AS (SELECT graph_version, graph_latency_ms / 1000.0 AS v,
             ROW_NUMBER() OVER (PARTITION BY graph_version ORDER BY graph_latency_ms) AS rn,
             COUNT(*) OVER (PARTITION BY graph_version) AS n
      FROM t WHERE graph_latency_ms IS NOT NULL),
p AS (SELECT graph_version, MAX(v) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50,
             MAX(v) FILTER (WHERE rn = (90 * n + 99) // 100) AS p90, MAX(v) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99
      FROM r GROUP BY graph_version),
v AS (SELECT b.graph_version, b.turns, p.p50, p.p90, p.p99, b.avg_cost, b.overall_success_pct
      FROM b LEFT JOIN p ON p.graph_version IS NOT DISTINCT FROM b.graph_version),
base AS (SELECT * FROM v WHERE graph_version = 'i1.0.0')
SELECT v.graph_version, v.turns, v.p50 AS graph_latency_p50, v.p90 AS graph_latency_p90, v.p99 AS graph_latency_p99,
       v.avg_cost, v.overall_success_pct, v.p50 - base.p50 AS p50_diff, v.p90 - base.p90 AS p90_diff,
       v.p99 - base.p99 AS p99_diff, v.avg_cost - base.avg_cost AS avg_cost_diff,
       v.overall_success_pct - base.overall_success_pct AS overall_success_pct_diff
FROM v LEFT JOIN base ON true
