-- Dollar cost of every staged turn by its exact graph version.
SELECT run_id, thread_id, turn_index + 1 AS turn_index, graph_version, timestamp_start,
       CASE WHEN graph_version = 'i1.0.0' THEN
              (graph_total_prompt_tokens + eval_total_prompt_tokens) / 1e6 * 0.4
            + (graph_total_completion_tokens + eval_total_completion_tokens) / 1e6 * 1.6
            WHEN graph_version = 'i1.0.1' THEN
              graph_total_prompt_tokens / 1e6 * 0.15 + eval_total_prompt_tokens / 1e6 * 0.04
            + graph_total_completion_tokens / 1e6 * 0.6 + eval_total_completion_tokens / 1e6 * 0.15
       END AS cost_per_query_total
FROM turn_log
