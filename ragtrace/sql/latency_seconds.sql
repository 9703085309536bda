-- Latency measures of every staged turn in seconds.
SELECT run_id, thread_id, turn_index + 1 AS turn_index, graph_version,
       total_latency_ms / 1000.0 AS total_latency_s, graph_latency_ms / 1000.0 AS graph_latency_s,
       evaluation_latency_ms / 1000.0 AS evaluation_latency_s, time_to_first_token_ms / 1000.0 AS time_to_first_token_s
FROM turn_log
