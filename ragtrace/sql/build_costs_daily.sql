-- Average, total and count of turn costs per UTC day and version.
WITH priced AS (
  SELECT CAST(timezone('UTC', timestamp_start) AS DATE) AS date, graph_version,
         CASE WHEN graph_version = 'i1.0.0' THEN
                (graph_total_prompt_tokens + eval_total_prompt_tokens) / 1e6 * 0.4
              + (graph_total_completion_tokens + eval_total_completion_tokens) / 1e6 * 1.6
              WHEN graph_version = 'i1.0.1' THEN
                graph_total_prompt_tokens / 1e6 * 0.15 + eval_total_prompt_tokens / 1e6 * 0.04
              + graph_total_completion_tokens / 1e6 * 0.6 + eval_total_completion_tokens / 1e6 * 0.15
         END AS cost
  FROM turn_log)
SELECT date, graph_version, AVG(cost) AS avg_cost_per_query, SUM(cost) AS total_daily_cost,
       COUNT(*) AS query_count
FROM priced GROUP BY date, graph_version
