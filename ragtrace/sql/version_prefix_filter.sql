-- Evaluations of the i1 version family with evaluation date and execution path.
SELECT run_id, thread_id, turn_index + 1 AS turn_index, graph_version, e.node_name, e.evaluator_name,
       CAST(timezone('UTC', e."timestamp") AS DATE) AS evaluation_date,
       CASE e.node_name WHEN 'generate_answer_with_rag' THEN 'RAG Path'
                        WHEN 'generate_simple_response' THEN 'Simple Response Path'
                        WHEN 'router' THEN 'Router' ELSE 'Other' END AS execution_path
FROM (SELECT run_id, thread_id, turn_index, graph_version, UNNEST(evaluations) AS e FROM turn_log)
WHERE starts_with(graph_version, 'i1')
