-- Monthly spend per version with month subtotals and a grand total.
WITH t AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', timestamp_start) AS DATE)) AS DATE) AS month, graph_version,
         CASE WHEN graph_version = 'i1.0.0' THEN
                (graph_total_prompt_tokens + eval_total_prompt_tokens) / 1e6 * 0.4
              + (graph_total_completion_tokens + eval_total_completion_tokens) / 1e6 * 1.6
              WHEN graph_version = 'i1.0.1' THEN
                graph_total_prompt_tokens / 1e6 * 0.15 + eval_total_prompt_tokens / 1e6 * 0.04
              + graph_total_completion_tokens / 1e6 * 0.6 + eval_total_completion_tokens / 1e6 * 0.15
         END AS cost
  FROM turn_log WHERE timestamp_start IS NOT NULL)
SELECT 'version' AS level, month, graph_version, COUNT(*) AS turns, COUNT(cost) AS priced_turns, SUM(cost) AS total_cost
FROM t GROUP BY month, graph_version
UNION ALL
SELECT 'month', month, NULL, COUNT(*), COUNT(cost), SUM(cost) FROM t GROUP BY month
UNION ALL
SELECT 'all', NULL, NULL, COUNT(*), COUNT(cost), SUM(cost) FROM t
