-- Day-over-day trends per version of median graph latency, success and tokens.
WITH t AS (SELECT *, CAST(timezone('UTC', timestamp_start) AS DATE) AS day FROM turn_log WHERE timestamp_start IS NOT NULL),
b AS (
  SELECT day, graph_version, COUNT(*) AS turns,
         SUM(len([x FOR x IN coalesce(evaluations, []) IF x.overall_success])) AS n_true,
         SUM(len([x FOR x IN coalesce(evaluations, []) IF x.overall_success IS NOT NULL])) AS n_judged,
         CAST(SUM(graph_total_prompt_tokens) AS BIGINT) AS graph_prompt_tokens,
         CAST(SUM(graph_total_completion_tokens) AS BIGINT) AS graph_completion_tokens,
         CAST(SUM(eval_total_prompt_tokens) AS BIGINT) AS eval_prompt_tokens,
         CAST(SUM(eval_total_completion_tokens) AS BIGINT) AS eval_completion_tokens
  FROM t GROUP BY day, graph_version),
r AS (SELECT day, graph_version, graph_latency_ms / 1000.0 AS v,
             ROW_NUMBER() OVER (PARTITION BY day, graph_version ORDER BY graph_latency_ms) AS rn,
             COUNT(*) OVER (PARTITION BY day, graph_version) AS n
      FROM t WHERE graph_latency_ms IS NOT NULL),
p AS (SELECT day, graph_version, MAX(v) FILTER (WHERE rn = (n + 1) // 2) AS graph_latency_p50 FROM r GROUP BY 1, 2),
d AS (SELECT b.*, p.graph_latency_p50, ROUND(100.0 * n_true / NULLIF(n_judged, 0), 2) AS overall_success_pct
      FROM b LEFT JOIN p ON p.day = b.day AND p.graph_version IS NOT DISTINCT FROM b.graph_version)
SELECT day, graph_version, turns, graph_latency_p50, overall_success_pct, graph_prompt_tokens, graph_completion_tokens,
       eval_prompt_tokens, eval_completion_tokens,
       graph_latency_p50 - LAG(graph_latency_p50) OVER w AS graph_latency_p50_change,
       overall_success_pct - LAG(overall_success_pct) OVER w AS overall_success_pct_change,
       graph_prompt_tokens - LAG(graph_prompt_tokens) OVER w AS graph_prompt_tokens_change,
       graph_completion_tokens - LAG(graph_completion_tokens) OVER w AS graph_completion_tokens_change,
       eval_prompt_tokens - LAG(eval_prompt_tokens) OVER w AS eval_prompt_tokens_change,
       eval_completion_tokens - LAG(eval_completion_tokens) OVER w AS eval_completion_tokens_change
FROM d WINDOW w AS (PARTITION BY graph_version ORDER BY day)
