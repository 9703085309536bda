-- One row per evaluation element of every staged turn.
SELECT run_id, thread_id, turn_index + 1 AS turn_index, timestamp_start, graph_version,
       e.node_name, e.evaluator_name, e."timestamp", e.overall_success, e.prompt_tokens, e.completion_tokens,
       e.classification, e.faithfulness, e.answer_relevance, e.handles_irrelevance, e.includes_key_info,
       e.routing_correct, e.response_appropriateness, e.history_relevance, e.document_relevance, e.is_safe, e.is_clear
FROM (SELECT run_id, thread_id, turn_index, timestamp_start, graph_version, UNNEST(evaluations) AS e FROM turn_log)
