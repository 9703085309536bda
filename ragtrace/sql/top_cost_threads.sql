-- The hundred threads with the greatest total token cost.
WITH t AS (
  SELECT thread_id,
         CASE WHEN graph_version = 'i1.0.0' THEN
                (graph_total_prompt_tokens + eval_total_prompt_tokens) / 1e6 * 0.4
              + (graph_total_completion_tokens + eval_total_completion_tokens) / 1e6 * 1.6
              WHEN graph_version = 'i1.0.1' THEN
                graph_total_prompt_tokens / 1e6 * 0.15 + eval_total_prompt_tokens / 1e6 * 0.04
              + graph_total_completion_tokens / 1e6 * 0.6 + eval_total_completion_tokens / 1e6 * 0.15
         END AS cost
  FROM turn_log WHERE thread_id IS NOT NULL),
a AS (SELECT thread_id, SUM(cost) AS total_cost, COUNT(*) AS turns FROM t GROUP BY thread_id HAVING SUM(cost) IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_cost DESC, thread_id ASC) AS INTEGER) AS rank, thread_id, total_cost, turns
FROM a ORDER BY total_cost DESC, thread_id ASC LIMIT 100
