-- One summary row per conversation thread.
WITH t AS (
  SELECT thread_id, run_id, graph_version, timestamp_start, timestamp_end,
         coalesce(graph_total_prompt_tokens, 0) + coalesce(graph_total_completion_tokens, 0)
           + coalesce(eval_total_prompt_tokens, 0) + coalesce(eval_total_completion_tokens, 0) AS tokens,
         CASE WHEN graph_version = 'i1.0.0' THEN
                (graph_total_prompt_tokens + eval_total_prompt_tokens) / 1e6 * 0.4
              + (graph_total_completion_tokens + eval_total_completion_tokens) / 1e6 * 1.6
              WHEN graph_version = 'i1.0.1' THEN
                graph_total_prompt_tokens / 1e6 * 0.15 + eval_total_prompt_tokens / 1e6 * 0.04
              + graph_total_completion_tokens / 1e6 * 0.6 + eval_total_completion_tokens / 1e6 * 0.15
         END AS cost,
         len([x FOR x IN coalesce(evaluations, []) IF x.overall_success]) AS n_true,
         len([x FOR x IN coalesce(evaluations, []) IF x.overall_success IS NOT NULL]) AS n_judged
  FROM turn_log WHERE thread_id IS NOT NULL)
SELECT thread_id, COUNT(*) AS turns, COUNT(DISTINCT run_id) AS runs, MIN(timestamp_start) AS first_start,
       MAX(timestamp_end) AS last_end,
       coalesce(list(DISTINCT graph_version ORDER BY graph_version) FILTER (WHERE graph_version IS NOT NULL), []) AS versions,
       CAST(SUM(tokens) AS BIGINT) AS total_tokens, SUM(cost) AS total_cost,
       ROUND(100.0 * SUM(n_true) / NULLIF(SUM(n_judged), 0), 2) AS success_pct
FROM t GROUP BY thread_id
