-- One flat row per staged turn, turns numbered from 1.
SELECT run_id, thread_id, turn_index + 1 AS turn_index, graph_version, timestamp_start, timestamp_end,
       query, response, total_latency_ms, graph_latency_ms, time_to_first_token_ms, evaluation_latency_ms,
       graph_total_prompt_tokens, graph_total_completion_tokens, eval_total_prompt_tokens, eval_total_completion_tokens
FROM turn_log
